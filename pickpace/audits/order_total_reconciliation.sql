-- Orders whose subtotal can't be confirmed from their lines.
-- uses: latest_orders, latest_lines
SELECT coalesce(o.pk, l.p_order) AS ord_pk,
    CASE
        WHEN count(o.pk) = 0 THEN 'no_order'
        WHEN count(l.pk) = 0 THEN 'no_lines'
        WHEN bool_or(p_subtotal IS NULL OR p_totalprice IS NULL) THEN 'null_amount'
        WHEN sum(p_totalprice) != p_subtotal THEN 'mismatch'
    END AS problem,
    p_subtotal,
    coalesce(sum(p_totalprice), 0)::DECIMAL(28, 2) AS lines_total,
    (p_subtotal - lines_total)::DECIMAL(28, 2) AS difference,
    count(l.pk) AS line_count
FROM latest_orders AS o
FULL JOIN (FROM latest_lines WHERE p_order IS NOT NULL) AS l ON l.p_order = o.pk
GROUP BY ord_pk, p_subtotal
HAVING problem IS NOT NULL
