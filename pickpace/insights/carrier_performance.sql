-- Deliveries, failures and cost per week and cleaned carrier name.
-- uses: faster_delivery
WITH deliveries AS (
    SELECT fy_pw, nullif(lower(trim(carrier, ' ')), '') AS name, con_no,
        max(con_delivery_cost) AS cost,
        bool_or(c_failed_fulfilment_sla = 1) AS late
    FROM faster_delivery
    WHERE con_count = 1 AND ofc_type != 'INSTORE_PICKUP'
    GROUP BY ALL
)
SELECT fy_pw, name AS carrier,
    count(*) AS consignments,
    count(*) FILTER (late) AS failed,
    sum(cost)::DECIMAL(28, 2) AS total_cost,
    avg(cost) AS mean_cost,
    count(*) / sum(count(*)) OVER (PARTITION BY fy_pw) AS volume_share
FROM deliveries
GROUP BY fy_pw, name
