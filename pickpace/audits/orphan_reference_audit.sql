-- Per link: how many latest live rows point nowhere, to a missing row, to one that is not live and to a live one.
-- uses: latest_lines, latest_consignments, latest_entries
WITH links(link, points_to) AS (
    VALUES ('orderentries.p_order', 'order'), ('orderentries.p_product', 'product'),
        ('consignments.p_order', 'order'), ('consignments.p_warehouse', 'warehouse'),
        ('consignments.p_status', 'code'), ('consignments.p_shippingaddress', 'address'),
        ('consignmententries.p_consignment', 'consignment'), ('consignmententries.p_orderentry', 'line')
), starts AS (
    SELECT 'orderentries.p_order' AS link, pk AS record, p_order AS pk FROM latest_lines
    UNION ALL SELECT 'orderentries.p_product', pk, p_product FROM latest_lines
    UNION ALL SELECT 'consignments.p_order', pk, p_order FROM latest_consignments
    UNION ALL SELECT 'consignments.p_warehouse', pk, p_warehouse FROM latest_consignments
    UNION ALL SELECT 'consignments.p_status', pk, p_status FROM latest_consignments
    UNION ALL SELECT 'consignments.p_shippingaddress', pk, p_shippingaddress FROM latest_consignments
    UNION ALL SELECT 'consignmententries.p_consignment', pk, p_consignment FROM latest_entries
    UNION ALL SELECT 'consignmententries.p_orderentry', pk, p_orderentry FROM latest_entries
), ends AS (
    SELECT points_to, pk, bool_or(cir_iscurrent AND NOT cir_isdeleted) AS is_live
    FROM (
        SELECT 'order' AS points_to, pk, cir_iscurrent, cir_isdeleted FROM orders_all
        UNION ALL SELECT 'line', pk, cir_iscurrent, cir_isdeleted FROM orderentries
        UNION ALL SELECT 'consignment', pk, cir_iscurrent, cir_isdeleted FROM consignments
        UNION ALL SELECT 'warehouse', pk, cir_iscurrent, cir_isdeleted FROM warehouses
        UNION ALL SELECT 'code', pk, cir_iscurrent, cir_isdeleted FROM enumerationvalues
        UNION ALL SELECT 'address', pk, cir_iscurrent, cir_isdeleted FROM addresses
        UNION ALL SELECT 'product', pk, true, false FROM products
    )
    GROUP BY ALL
)
SELECT link,
    count(record) AS checked,
    count(record) FILTER (pk IS NULL) AS null_links,
    count(pk) FILTER (is_live IS NULL) AS missing,
    count(pk) FILTER (NOT is_live) AS not_live,
    count(pk) FILTER (is_live) AS resolved,
    count(DISTINCT pk) FILTER (is_live IS NULL) AS missing_keys
FROM links
LEFT JOIN starts USING (link)
LEFT JOIN ends USING (points_to, pk)
GROUP BY ALL
