-- Open, unpacked consignments of cleared, original orders at each numbered store, with their due time on its clock.
-- uses: latest_consignments, latest_orders, latest_codes, finished_statuses, live_store_paths
WITH work AS (
    SELECT DISTINCT store_no, c.pk AS con_pk, p_code AS con_no, stage.code AS status, kind.code AS ofc_type,
        zone.name AS zone_name, sent_ts,
        timezone('Australia/Melbourne', sent_ts) - INTERVAL 1 HOUR AS hour_before
    FROM latest_consignments AS c
    JOIN live_store_paths USING (p_warehouse)
    JOIN latest_codes AS stage ON stage.pk = p_status
    LEFT JOIN latest_codes AS kind ON kind.pk = p_ofcorderdeliverytype
    LEFT JOIN pg_timezone_names() AS zone ON zone.name = location_timezone
    WHERE store_no IS NOT NULL AND sent_ts IS NOT NULL AND packed_ts IS NULL AND cancel_ts IS NULL
        AND stage.code NOT IN (FROM finished_statuses) AND stage.code != 'CANCELLED'
        AND p_order IN (SELECT pk FROM latest_orders WHERE p_originalversion IS NULL AND p_fraudulent != 1)
)
SELECT store_no, con_pk, con_no, status, ofc_type,
    -- DuckDB takes the later instant of a repeated hour; the one before it is used if it reads the same.
    timezone(zone_name, hour_before + to_hours(if(timezone('Australia/Melbourne', hour_before) = sent_ts, 0, 1)))
        AS sent_local,
    [
        day + INTERVAL 15 HOUR
        FOR day IN [sent_local::DATE + ahead::INTEGER FOR ahead IN range(4)]
        IF isodow(day) <= 5 AND sent_local < day + INTERVAL 12 HOUR
    ][1] AS due_local,
    date_diff('minute', timezone(zone_name, TIMESTAMPTZ '2024-05-13 00:00:00+10'), due_local) AS minutes_left
FROM work
