-- The weekly rates of four reports, side by side per store.
-- uses: psr, cc_sla, fulfilment_sla, faster_delivery
WITH picking AS (
    SELECT fy_pw, store_no,
        sum(units_completed) / nullif(sum(units_assigned), 0) AS pick_success_rate,
        sum(wk_net_sales) AS net_sales
    FROM psr GROUP BY ALL
), pickups AS (
    SELECT fy_pw, location_code AS store_no, sum(sla_achieved_count) / sum(total_con_count) AS cc_sla_rate
    FROM cc_sla GROUP BY ALL
), packing AS (
    SELECT fy_pw, store_no, sum(con_pass_1day) / sum(con_total_1day) AS pass_1day_rate FROM fulfilment_sla GROUP BY ALL
), due_times AS (
    SELECT fy_pw, store_no, avg(1 - c_failed_fulfilment_sla) AS on_time_rate FROM faster_delivery GROUP BY ALL
)
SELECT fy_pw, store_no, pick_success_rate, net_sales, cc_sla_rate, pass_1day_rate, on_time_rate
FROM picking
FULL JOIN pickups USING (fy_pw, store_no)
FULL JOIN packing USING (fy_pw, store_no)
FULL JOIN due_times USING (fy_pw, store_no)
WHERE fy_pw IS NOT NULL AND store_no IS NOT NULL
