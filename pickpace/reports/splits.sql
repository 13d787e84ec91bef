-- Distinct orders and uncancelled consignments per week of ordering.
-- uses: live_orders, live_consignments, fiscal_days
WITH weeks AS (
    SELECT financial_year, financial_week_in_year, fy_pw,
        count(DISTINCT o.p_code) AS ordno,
        count(DISTINCT c.p_code) AS conno
    FROM live_orders AS o
    JOIN live_consignments AS c ON c.p_order = o.pk AND c.cancel_ts IS NULL
    LEFT JOIN fiscal_days ON calendar_date = createdts::DATE
    WHERE createdts >= DATE '2023-01-01' AND p_originalversion IS NULL AND p_fraudulent != 1
    GROUP BY ALL
)
SELECT financial_year, financial_week_in_year, fy_pw,
    (dense_rank() OVER (ORDER BY fy_pw DESC NULLS FIRST))::INTEGER AS fyp_rank,
    ordno,
    conno,
    conno / ordno AS splits
FROM weeks
