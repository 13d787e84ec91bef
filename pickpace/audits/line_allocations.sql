-- Each line's units ordered, assigned and found, over the uncancelled consignments of its own order.
-- uses: latest_lines, latest_consignments, latest_entries
WITH served AS (
    SELECT e.*, p_order
    FROM latest_entries AS e
    JOIN latest_consignments AS c ON c.pk = p_consignment AND cancel_ts IS NULL
)
SELECT l.pk AS oren_pk, l.p_order AS ord_pk,
    coalesce(l.p_quantity, 0) AS units_ordered,
    coalesce(sum(served.p_quantity), 0)::BIGINT AS units_assigned,
    coalesce(sum(p_shippedquantity), 0)::BIGINT AS units_completed,
    count(DISTINCT p_consignment) AS consignments
FROM latest_lines AS l
LEFT JOIN served ON p_orderentry = l.pk AND served.p_order = l.p_order
GROUP BY ALL
