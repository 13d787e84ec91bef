-- Ready pickups by how they first left the shelf.
-- uses: latest_consignments, latest_codes
WITH endings AS (
    SELECT DISTINCT ON (v.pk) v.pk, code = 'RETURNED_TO_FLOOR' AS put_back, v.modifiedts AS ended_ts
    FROM consignments AS v
    JOIN latest_codes ON latest_codes.pk = p_status
    WHERE code IN ('PICKUP_COMPLETE', 'PARTIALLY_PICKED_UP', 'RETURNED_TO_FLOOR')
    ORDER BY v.version_no
)
SELECT p_warehouse,
    count(*) AS ready,
    count(*) FILTER (NOT put_back) AS collected,
    count(*) FILTER (put_back) AS returned,
    count(*) - count(put_back) AS waiting,
    avg(date_diff('microsecond', ready_ts, ended_ts) / 3.6e9) FILTER (NOT put_back AND ended_ts >= ready_ts)
        AS mean_wait_hours
FROM latest_consignments
LEFT JOIN endings USING (pk)
WHERE p_ofcorderdeliverytype IN (SELECT pk FROM latest_codes WHERE code = 'INSTORE_PICKUP')
    AND ready_ts IS NOT NULL
    AND cancel_ts IS NULL
GROUP BY ALL
