-- Distinct consignments with each kind of event, per warehouse and hour.
-- uses: consignment_versions
SELECT p_warehouse, date_trunc('hour', moment) AS hour_start,
    count(DISTINCT pk) FILTER (kind = 'sent_ts') AS sent,
    count(DISTINCT pk) FILTER (kind = 'packed_ts') AS packed,
    count(DISTINCT pk) FILTER (kind = 'cancel_ts') AS cancelled
FROM consignment_versions UNPIVOT (moment FOR kind IN (sent_ts, packed_ts, cancel_ts))
GROUP BY ALL
