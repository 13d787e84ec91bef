-- Pick success at each of four time levels and three place levels.
-- uses: psr
SELECT
    CASE grouping(fy_pw, period, year) WHEN 3 THEN 'week' WHEN 5 THEN 'period' WHEN 6 THEN 'year' ELSE 'all' END
        AS time_level,
    coalesce(fy_pw, period, year) AS time_label,
    CASE grouping(store_no, state_abv) WHEN 1 THEN 'store' WHEN 2 THEN 'state' ELSE 'all' END AS place_level,
    coalesce(store_no, state_abv) AS place,
    sum(days.consignments)::BIGINT AS consignments,
    sum(days.units_assigned)::BIGINT AS units_assigned,
    sum(days.units_completed)::BIGINT AS units_completed,
    sum(wk_net_sales) AS net_sales,
    sum(days.units_completed) / nullif(sum(days.units_assigned), 0) AS pick_success_rate
FROM (SELECT *, fy_pw[:9] AS period, fy_pw[:6] AS year FROM psr) AS days
GROUP BY GROUPING SETS (fy_pw, period, year, ()), GROUPING SETS (store_no, state_abv, ())
HAVING count(*) > 0
