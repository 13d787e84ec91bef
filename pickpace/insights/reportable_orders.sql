-- The latest live orders that are cleared originals from 2023, with their week and delivery mode.
-- uses: latest_orders, latest_codes, fiscal_days
SELECT o.pk AS ord_pk, fy_pw, mode.code AS delivery_mode
FROM latest_orders AS o
LEFT JOIN latest_codes AS mode ON mode.pk = p_deliverymode
LEFT JOIN fiscal_days ON calendar_date = createdts::DATE
WHERE createdts >= DATE '2023-01-01' AND p_originalversion IS NULL AND p_fraudulent != 1
