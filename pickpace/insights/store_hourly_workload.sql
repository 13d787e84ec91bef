-- Consignments and failures per store, local weekday and local hour of sending.
-- uses: faster_delivery
WITH hours AS (
    SELECT store_no, day_of_wk, hour(stw_tz_adj)::INTEGER AS local_hour,
        count(DISTINCT con_no) AS consignments,
        count(DISTINCT con_no) FILTER (c_failed_fulfilment_sla = 1) AS failed
    FROM faster_delivery
    WHERE stw_tz_adj IS NOT NULL
    GROUP BY ALL
)
SELECT *, consignments / sum(consignments) OVER (PARTITION BY store_no) AS store_share FROM hours
