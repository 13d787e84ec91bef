-- Every entry of started work on a cleared order, at each store and under each version of its type, with local times.
-- uses: live_orders, live_entries, live_consignments, live_codes, live_store_paths, fiscal_days, waiting_statuses
WITH matches AS (
    SELECT c.* EXCLUDE (p_code), c.p_code AS con_no, o.p_code AS ord_no, e.p_quantity, e.p_shippedquantity,
        stage.code AS status, kind.code AS ofc_type, location_code, location_name, state_abv,
        -- DuckDB takes the later instant of a repeated hour; the one before it is used if it reads the same.
        [
            timezone(zone.name, if(
                timezone('Australia/Melbourne', timezone('Australia/Melbourne', wall) - INTERVAL 1 HOUR) = wall,
                timezone('Australia/Melbourne', wall) - INTERVAL 1 HOUR,
                timezone('Australia/Melbourne', wall)
            ))
            FOR wall IN [sent_ts, packed_ts, coalesce(cancel_ts, packed_ts)]
        ] AS local_times
    FROM live_consignments AS c
    JOIN live_entries AS e ON e.p_consignment = c.pk
    JOIN live_orders AS o ON o.pk = c.p_order AND p_fraudulent != 1
    JOIN live_store_paths USING (p_warehouse)
    JOIN live_codes AS stage ON stage.pk = p_status
    LEFT JOIN enumerationvalues AS kind ON kind.pk = p_ofcorderdeliverytype
    LEFT JOIN pg_timezone_names() AS zone ON zone.name = location_timezone
    WHERE store_no IS NOT NULL AND stage.code NOT IN (FROM waiting_statuses)
)
SELECT activity_ts, status, financial_year, fy_pw,
    location_code AS store_no, location_name AS store_name, ord_no, con_no, p_carrier AS carrier, state_abv AS state,
    sent_ts AS stw_date, packed_ts AS packed_date, promise_ts AS promise_date, p_shippitprice AS con_delivery_cost,
    ofc_type,
    ofc_type IS NULL OR (ofc_type != 'INSTORE_PICKUP' AND status = 'PICKED') AS unsettled,
    if(unsettled OR status = 'CANCELLED', 0, 1)::BIGINT AS con_count,
    if(unsettled, 0, p_quantity) AS assigned,
    if(con_count = 1 OR ofc_type = 'INSTORE_PICKUP', p_shippedquantity, 0) AS completed,
    local_times[1] AS stw_tz_adj,
    local_times[2] AS packed_tz_adj,
    dayofweek(stw_tz_adj)::INTEGER AS day_of_wk,
    -- 15:00 on the first Monday to Friday whose noon is still ahead.
    [
        day + INTERVAL 15 HOUR
        FOR day IN [stw_tz_adj::DATE + ahead::INTEGER FOR ahead IN range(4)]
        IF isodow(day) <= 5 AND stw_tz_adj < day + INTERVAL 12 HOUR
    ][1] AS tz_adj_due_ts,
    if(local_times[3] > tz_adj_due_ts, 1, 0) AS c_failed_fulfilment_sla
FROM matches
LEFT JOIN fiscal_days ON calendar_date = activity_ts::DATE
