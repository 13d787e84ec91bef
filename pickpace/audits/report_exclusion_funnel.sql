-- Consignments per warehouse by the first condition of the due-time report that they fail.
-- uses: latest_orders, latest_consignments, latest_codes, live_entries, live_store_paths, waiting_statuses
WITH outcomes AS (
    SELECT p_warehouse,
        CASE
            WHEN activity_ts IS NULL THEN 'no_activity'
            WHEN activity_ts < DATE '2023-06-01' THEN 'too_early'
            WHEN o.pk IS NULL THEN 'no_order'
            WHEN p_fraudulent IS NULL THEN 'unscreened'
            WHEN p_fraudulent = 1 THEN 'fraud'
            WHEN stage.code IS NULL THEN 'no_status'
            WHEN stage.code IN (FROM waiting_statuses) THEN 'not_started'
            WHEN NOT EXISTS (FROM live_store_paths WHERE p_warehouse = c.p_warehouse AND store_no IS NOT NULL)
                THEN 'no_store'
            WHEN NOT EXISTS (FROM live_entries WHERE p_consignment = c.pk) THEN 'no_entries'
            ELSE 'kept'
        END AS outcome
    FROM latest_consignments AS c
    LEFT JOIN latest_orders AS o ON o.pk = p_order
    LEFT JOIN latest_codes AS stage ON stage.pk = p_status
)
SELECT p_warehouse, outcome,
    count(*) AS consignments,
    count(*) / sum(count(*)) OVER (PARTITION BY p_warehouse) AS share
FROM outcomes
GROUP BY p_warehouse, outcome
