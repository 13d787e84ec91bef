-- The picking feed added up per week, store, one-pass flag and delivery type.
-- uses: daily_picking_results
SELECT fy_pw, store_no, state, state_abv, c_onepass,
    count(*) FILTER (cnc_sla_achieved_count = 1) AS cnc_sla_achieved_count,
    count(DISTINCT con_no) AS count_con_no,
    ofc_type,
    count(*) FILTER (con_count = 1) AS net_con_count,
    sum(day_p_qty)::BIGINT AS sum_unit_p_qty,
    sum(day_s_qty)::BIGINT AS sum_unit_s_qty,
    sum(day_net_sales) AS net_sales
FROM daily_picking_results
GROUP BY ALL
