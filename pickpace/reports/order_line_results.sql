-- Unit price and unit discount of the distinct lines of original orders with recent activity.
-- uses: live_orders, live_lines, live_consignments
WITH lines AS (
    SELECT DISTINCT
        o.pk AS ord_pk, o.p_code AS ord_no, p_totaldiscounts AS discounts, p_subtotal AS subtotal,
        l.pk AS oren_pk, p_product, p_quantity AS units, p_totalprice AS total,
        trim(product.p_code, ' ') AS sku_no, p_catalogversion AS catalog_version
    FROM live_orders AS o
    JOIN live_lines AS l ON l.p_order = o.pk
    LEFT JOIN products AS product ON product.pk = p_product
    WHERE p_originalversion IS NULL
        AND o.pk IN (SELECT p_order FROM live_consignments WHERE activity_ts >= DATE '2023-01-01')
)
SELECT ord_pk, ord_no, sku_no, catalog_version, oren_pk,
    p_product AS oren_p_product,
    if(units > 0, total::DOUBLE / units, 0) AS adj_item_base_price,
    units AS oren_p_quantity,
    discounts AS ord_p_total_discounts,
    subtotal AS ord_p_subtotal,
    if(units > 0 AND subtotal > 0, discounts::DOUBLE / subtotal::DOUBLE * adj_item_base_price, 0) AS discount_per_item
FROM lines
