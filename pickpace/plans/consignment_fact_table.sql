-- Each latest live consignment with everything that can be looked up for it.
-- uses: latest_consignments, latest_orders, latest_entries, latest_codes, live_store_paths, fiscal_days
SELECT c.pk AS con_pk, c.p_code AS con_no, o.p_code AS ord_no, p_warehouse,
    (
        SELECT string_agg(DISTINCT store_no, ',' ORDER BY store_no)
        FROM live_store_paths WHERE p_warehouse = c.p_warehouse
    ) AS store_nos,
    (SELECT code FROM latest_codes WHERE pk = p_status) AS status,
    (SELECT code FROM latest_codes WHERE pk = p_ofcorderdeliverytype) AS ofc_type,
    (SELECT code FROM latest_codes WHERE pk = p_rejectreason) AS reject_reason,
    (SELECT code FROM latest_codes WHERE pk = p_deliverymode) AS delivery_mode,
    activity_ts::DATE AS activity_date,
    (SELECT fy_pw FROM fiscal_days WHERE calendar_date = activity_ts::DATE) AS fy_pw,
    (SELECT coalesce(sum(p_quantity), 0)::BIGINT FROM latest_entries WHERE p_consignment = c.pk) AS units_assigned,
    (SELECT coalesce(sum(p_shippedquantity), 0)::BIGINT FROM latest_entries WHERE p_consignment = c.pk)
        AS units_completed
FROM latest_consignments AS c
LEFT JOIN latest_orders AS o ON o.pk = p_order
