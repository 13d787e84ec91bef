-- Pickups whose highest version was neither ready nor cancelled by a promise that the feed's clock has passed.
-- uses: newest_consignments, latest_codes
SELECT pk AS con_pk, p_code AS con_no, p_warehouse, promise_ts,
    CASE
        WHEN ready_ts IS NOT NULL THEN 'ready_late'
        WHEN cancel_ts IS NOT NULL THEN 'cancelled_late'
        ELSE 'waiting'
    END AS outcome,
    date_diff('minute', promise_ts, coalesce(ready_ts, cancel_ts, clock)) AS minutes_overdue
FROM (SELECT *, (SELECT max(modifiedts) FROM consignments) AS clock FROM newest_consignments)
WHERE p_ofcorderdeliverytype IN (SELECT pk FROM latest_codes WHERE code = 'INSTORE_PICKUP')
    AND promise_ts < least(ready_ts, cancel_ts, clock)
