-- Decided pickup promises and those kept, per warehouse and band of promised minutes.
-- uses: latest_consignments, latest_orders, latest_codes
SELECT p_warehouse,
    list_max([0] || [band FOR band IN [100, 240, 720, 1440] IF date_diff('minute', sent_ts, promise_ts) >= band])
        AS from_minutes,
    count(*) AS promises,
    count(*) FILTER (ready_ts <= promise_ts) AS kept,
    kept / promises AS kept_rate
FROM latest_consignments
WHERE p_ofcorderdeliverytype IN (SELECT pk FROM latest_codes WHERE code = 'INSTORE_PICKUP')
    AND p_warehouse IS NOT NULL AND promise_ts IS NOT NULL AND cancel_ts IS NULL
    AND p_order IN (SELECT pk FROM latest_orders WHERE p_originalversion IS NULL AND p_fraudulent != 1)
    AND NOT EXISTS (FROM latest_codes AS stage WHERE stage.pk = p_status AND code = 'CANCELLED')
    AND sent_ts >= DATE '2023-01-01'
    AND (ready_ts IS NOT NULL OR promise_ts < DATE '2024-05-13')
GROUP BY p_warehouse, from_minutes
