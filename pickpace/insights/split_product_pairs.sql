-- The hundred pairs most often split, by brute force.
-- uses: product_picks
WITH baskets AS (
    SELECT p_order, p_product, list(p_warehouse) AS places
    FROM product_picks
    WHERE cancel_ts IS NULL AND p_order = line_order
    GROUP BY ALL
), pairs AS (
    SELECT a.p_product AS product_a, b.p_product AS product_b,
        count(*) AS orders_together,
        count(*) FILTER (NOT list_has_any(a.places, b.places)) AS orders_split
    FROM baskets AS a
    JOIN baskets AS b ON a.p_order = b.p_order AND a.p_product < b.p_product
    GROUP BY ALL
)
SELECT *,
    (row_number() OVER (ORDER BY orders_split DESC, orders_together DESC, product_a, product_b))::INTEGER AS pair_rank
FROM pairs
WHERE orders_split > 0
QUALIFY pair_rank <= 100
