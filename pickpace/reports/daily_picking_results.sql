-- One-pass flag, units and net sales per worked consignment and numbered store.
-- uses: latest_consignments, latest_entries, latest_codes, live_store_paths, order_line_results, fiscal_days
WITH units AS (
    SELECT p_consignment AS con_pk,
        min(if(p_shippedquantity = p_quantity, 1, 0)) AS c_onepass,
        sum(p_quantity)::BIGINT AS day_p_qty,
        sum(p_shippedquantity)::BIGINT AS day_s_qty
    FROM latest_entries
    GROUP BY ALL
), sales AS (
    SELECT p_consignment AS con_pk,
        sum(p_shippedquantity * (adj_item_base_price - discount_per_item) * 10 / 11) AS day_net_sales
    FROM latest_entries
    JOIN order_line_results ON oren_pk = p_orderentry
    GROUP BY ALL
), stores AS (
    SELECT DISTINCT p_warehouse, store_no, state, state_abv FROM live_store_paths WHERE store_no IS NOT NULL
)
SELECT con_pk, store_no, p_code AS con_no, activity_ts::DATE AS activity_date, fy_pw, state, state_abv,
    kind.code AS ofc_type,
    c_onepass,
    if(ready_ts <= promise_ts, 1, 0) AS cnc_sla_achieved_count,
    if(cancel_ts IS NULL, 1, 0) AS con_count,
    day_p_qty, day_s_qty, day_net_sales
FROM latest_consignments AS c
JOIN units ON con_pk = c.pk
JOIN stores USING (p_warehouse)
LEFT JOIN sales USING (con_pk)
LEFT JOIN latest_codes AS kind ON kind.pk = p_ofcorderdeliverytype
LEFT JOIN fiscal_days ON calendar_date = packed_ts::DATE
WHERE activity_ts IS NOT NULL
