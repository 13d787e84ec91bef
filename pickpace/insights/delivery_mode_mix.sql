-- Each delivery mode's share of its week, now and a year earlier.
-- uses: delivery_mode_share
WITH shares AS (
    SELECT fy_pw, delivery_mode,
        count_ord_no / sum(count_ord_no) OVER (PARTITION BY fy_pw) AS order_share,
        count_con_no / sum(count_con_no) OVER (PARTITION BY fy_pw) AS consignment_share,
        count_con_no / count_ord_no AS consignments_per_order
    FROM delivery_mode_share
)
SELECT this.*, earlier.order_share AS order_share_last_year
FROM shares AS this
LEFT JOIN shares AS earlier
    ON earlier.fy_pw = 'FY' || (this.fy_pw[3:6]::INTEGER - 1) || this.fy_pw[7:]
    AND earlier.delivery_mode IS NOT DISTINCT FROM this.delivery_mode
