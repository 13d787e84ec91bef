-- When each consignment reached its warehouse and when it left the queue; 'infinity' if it hasn't.
-- uses: latest_consignments
SELECT pk AS con_pk, p_warehouse, sent_ts, least(packed_ts, cancel_ts, TIMESTAMP 'infinity') AS finish_ts
FROM latest_consignments
WHERE p_warehouse IS NOT NULL AND sent_ts IS NOT NULL
