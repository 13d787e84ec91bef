-- Stores ranked by on-time rate in each fiscal period.
-- uses: faster_delivery
WITH rates AS (
    SELECT fy_pw[:9] AS fiscal_period, store_no, state,
        count(*) AS consignments,
        count(*) FILTER (c_failed_fulfilment_sla = 0) AS on_time,
        count(*) FILTER (c_failed_fulfilment_sla = 0) / count(*) AS on_time_rate
    FROM faster_delivery
    WHERE con_count = 1 AND fy_pw IS NOT NULL AND store_no IS NOT NULL AND tz_adj_due_ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    (rank() OVER (PARTITION BY fiscal_period ORDER BY on_time_rate DESC))::INTEGER AS chain_rank,
    (rank() OVER (PARTITION BY fiscal_period, state ORDER BY on_time_rate DESC))::INTEGER AS state_rank
FROM rates
