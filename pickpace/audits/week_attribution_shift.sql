-- Consignments by the weeks of their order, their packing and their last activity.
-- uses: latest_orders, latest_consignments, fiscal_days
SELECT ordered.fy_pw AS order_week, packed.fy_pw AS packed_week, active.fy_pw AS activity_week,
    count(*) AS consignments,
    count(DISTINCT p_order) AS orders,
    coalesce(order_week = packed_week AND order_week = activity_week, false) AS same_week
FROM latest_consignments
JOIN latest_orders AS o ON o.pk = p_order
LEFT JOIN fiscal_days AS ordered ON ordered.calendar_date = createdts::DATE
LEFT JOIN fiscal_days AS packed ON packed.calendar_date = packed_ts::DATE
LEFT JOIN fiscal_days AS active ON active.calendar_date = activity_ts::DATE
GROUP BY order_week, packed_week, activity_week
