-- Each entry with its consignment's warehouse and its line's product, where both are known.
-- uses: latest_entries, latest_consignments, latest_lines
SELECT p_warehouse, p_product, c.p_order, l.p_order AS line_order, picked_ts, cancel_ts,
    e.p_quantity AS assigned,
    p_shippedquantity AS completed
FROM latest_entries AS e
JOIN latest_consignments AS c ON c.pk = p_consignment AND p_warehouse IS NOT NULL
JOIN latest_lines AS l ON l.pk = p_orderentry AND p_product IS NOT NULL
