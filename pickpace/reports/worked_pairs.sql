-- Cleared original orders with their packed or picked consignments, under every code that their mode has had.
-- uses: live_orders, live_consignments, fiscal_days
SELECT fy_pw, mode.code AS delivery_mode, o.p_code AS ord_no, c.p_code AS con_no, p_user
FROM live_orders AS o
JOIN live_consignments AS c ON c.p_order = o.pk AND c.cancel_ts IS NULL
LEFT JOIN enumerationvalues AS mode ON mode.pk = p_deliverymode
LEFT JOIN fiscal_days ON calendar_date = activity_ts::DATE
WHERE activity_ts >= DATE '2023-01-01' AND p_originalversion IS NULL AND p_fraudulent != 1
