-- Runs of distinct packing events that are at most 30 minutes apart.
WITH events AS (
    SELECT p_warehouse, p_packeddate AS moment,
        moment > lag(moment) OVER (PARTITION BY p_warehouse ORDER BY moment) + INTERVAL 30 MINUTE AS after_pause
    FROM (SELECT DISTINCT pk, p_warehouse, p_packeddate FROM consignments)
    WHERE p_warehouse IS NOT NULL AND p_packeddate IS NOT NULL
)
SELECT p_warehouse, min(moment) AS session_start, max(moment) AS session_end, count(*) AS packed
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY p_warehouse ORDER BY moment) AS pauses FROM events)
GROUP BY p_warehouse, pauses
