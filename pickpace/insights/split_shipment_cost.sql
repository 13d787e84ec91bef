-- Orders and their delivery cost by mode and number of parcels.
-- uses: reportable_orders, latest_consignments
WITH per_order AS (
    SELECT ord_pk, delivery_mode, count(*) AS parcels, count(DISTINCT p_warehouse) AS places,
        list(coalesce(p_shippitprice, 0)) AS prices
    FROM reportable_orders
    JOIN latest_consignments ON p_order = ord_pk AND cancel_ts IS NULL
    GROUP BY ALL
)
SELECT delivery_mode, parcels,
    count(*) AS orders,
    count(*) FILTER (places > 1) AS multi_warehouse_orders,
    sum(list_sum(prices))::DECIMAL(28, 2) AS delivery_cost,
    sum(list_sum(prices) - list_max(prices))::DECIMAL(28, 2) AS extra_cost
FROM per_order
GROUP BY ALL
