-- For every consignment version: its pickup promise at each of its stores, if it left the store enough time.
-- uses: consignment_versions, live_orders, live_codes, live_store_paths, fiscal_days
SELECT c.pk, c.version_no, c.cir_iscurrent, c.cir_isdeleted, ready_ts, promise_ts,
    fy_pw, sent_ts::DATE AS stw_date, state AS state_name, location_code, location_name,
    row(o.p_code, c.p_code, sent_ts, ready_ts, promise_ts) AS promise,
    ready_ts <= promise_ts AS kept
FROM consignment_versions AS c
JOIN live_orders AS o ON o.pk = c.p_order AND p_fraudulent != 1
JOIN live_store_paths USING (p_warehouse)
LEFT JOIN fiscal_days ON calendar_date = packed_ts::DATE
WHERE p_ofcorderdeliverytype IN (SELECT pk FROM live_codes WHERE code = 'INSTORE_PICKUP')
    AND state IS NOT NULL
    AND sent_ts >= DATE '2023-01-01'
    AND cancel_ts IS NULL
    AND date_diff('minute', sent_ts, promise_ts) >= 100
