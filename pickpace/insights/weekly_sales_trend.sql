-- Every store's net sales in every week that pick success spans, with the figures to compare them to.
-- uses: psr, fiscal_days
WITH weeks AS (
    SELECT DISTINCT fy_pw, accounting_year, 'FY' || (accounting_year - 1) || fy_pw[7:] AS year_ago
    FROM fiscal_days
    WHERE fy_pw BETWEEN (SELECT min(fy_pw) FROM psr) AND (SELECT max(fy_pw) FROM psr)
), store_weeks AS (
    SELECT store_no, unnest((SELECT list(weeks) FROM weeks), recursive := true)
    FROM (SELECT DISTINCT store_no FROM psr WHERE fy_pw IS NOT NULL)
), sales AS (
    SELECT store_no, fy_pw, accounting_year, year_ago, coalesce(sum(wk_net_sales), 0) AS net_sales
    FROM store_weeks
    LEFT JOIN psr USING (store_no, fy_pw)
    GROUP BY ALL
)
SELECT store_no, fy_pw, net_sales,
    lag(net_sales) OVER (PARTITION BY store_no ORDER BY fy_pw) AS previous_week,
    avg(net_sales) OVER (PARTITION BY store_no ORDER BY fy_pw ROWS 3 PRECEDING) AS average_4_weeks,
    sum(net_sales) OVER (PARTITION BY store_no, accounting_year ORDER BY fy_pw) AS year_to_date,
    (SELECT net_sales FROM sales WHERE store_no = this.store_no AND fy_pw = this.year_ago) AS last_year
FROM sales AS this
