-- Ordered value per week and delivery mode, divided into unsold parts, discount, tax and net sales.
-- uses: latest_orders, latest_lines, latest_consignments, latest_entries, latest_codes, fiscal_days
WITH claims AS (
    SELECT p_orderentry, p_order,
        sum(p_shippedquantity) FILTER (cancel_ts IS NULL) AS found_claim,
        sum(p_quantity) FILTER (cancel_ts IS NULL AND p_shippedquantity IS NULL) AS pending_claim,
        sum(p_quantity - p_shippedquantity) FILTER (cancel_ts IS NULL) AS short_claim,
        sum(p_quantity) FILTER (cancel_ts IS NOT NULL) AS cancelled_claim
    FROM latest_entries
    JOIN latest_consignments AS c ON c.pk = p_consignment
    GROUP BY ALL
), divided AS (
    SELECT fy_pw, code AS delivery_mode, p_totalprice,
        p_totalprice::DOUBLE / p_quantity AS price,
        if(p_subtotal > 0, coalesce(p_totaldiscounts, 0)::DOUBLE / p_subtotal::DOUBLE, 0) AS rate,
        least(greatest(found_claim, 0), p_quantity) AS found,
        least(greatest(pending_claim, 0), p_quantity - found) AS pending,
        least(greatest(short_claim, 0), p_quantity - found - pending) AS short,
        least(greatest(cancelled_claim, 0), p_quantity - found - pending - short) AS cancelled,
        p_quantity - found - pending - short - cancelled AS unassigned
    FROM latest_lines AS l
    JOIN latest_orders AS o ON o.pk = l.p_order
    LEFT JOIN claims ON p_orderentry = l.pk AND claims.p_order = l.p_order
    LEFT JOIN latest_codes ON latest_codes.pk = p_deliverymode
    LEFT JOIN fiscal_days ON calendar_date = createdts::DATE
    WHERE p_quantity > 0 AND p_totalprice IS NOT NULL
        AND createdts >= DATE '2023-01-01' AND p_originalversion IS NULL AND p_fraudulent != 1
)
SELECT fy_pw, delivery_mode,
    sum(p_totalprice)::DOUBLE AS ordered_value,
    sum(pending * price) AS pending_value,
    sum(short * price) AS short_value,
    sum(cancelled * price) AS cancelled_value,
    sum(unassigned * price) AS unassigned_value,
    sum(found * price * rate) AS discount,
    sum(found * price * (1 - rate) / 11) AS tax,
    sum(found * price * (1 - rate) * 10 / 11) AS net_sales
FROM divided
GROUP BY ALL
