-- Each warehouse's ten products with the most units not found.
-- uses: product_picks
WITH totals AS (
    SELECT p_warehouse, p_product,
        (sum(assigned - completed) FILTER (completed < assigned))::BIGINT AS units_short,
        count(*) FILTER (completed < assigned) AS short_entries,
        sum(assigned)::BIGINT AS units_assigned
    FROM product_picks
    WHERE picked_ts IS NOT NULL AND assigned - completed IS NOT NULL
    GROUP BY ALL
)
SELECT p_warehouse, p_product, (SELECT min(trim(p_code, ' ')) FROM products WHERE pk = p_product) AS sku_no,
    units_short, short_entries, units_assigned,
    (row_number() OVER (PARTITION BY p_warehouse ORDER BY units_short DESC, p_product))::INTEGER AS product_rank
FROM totals
WHERE units_short > 0
QUALIFY product_rank <= 10
