-- Per lookup: its starting rows, and the rows it gives with all versions and with live ones only.
-- uses: live_orders, live_lines, live_consignments
WITH starts AS (
    SELECT 'status' AS lookup, 'code' AS kind, p_status AS link FROM live_consignments
    UNION ALL SELECT 'type', 'code', p_ofcorderdeliverytype FROM live_consignments
    UNION ALL SELECT 'reason', 'code', p_rejectreason FROM live_consignments
    UNION ALL SELECT 'store_path', 'path', p_warehouse FROM live_consignments
    UNION ALL SELECT 'mode', 'code', p_deliverymode FROM live_orders
    UNION ALL SELECT 'product', 'product', p_product FROM live_lines
), ends AS (
    SELECT 'code' AS kind, pk, cir_iscurrent AND NOT cir_isdeleted AS is_live FROM enumerationvalues
    UNION ALL SELECT 'product', pk, true FROM products
    UNION ALL
    SELECT 'path', w.pk,
        w.cir_iscurrent AND r.cir_iscurrent AND s.cir_iscurrent
        AND NOT (w.cir_isdeleted OR r.cir_isdeleted OR s.cir_isdeleted)
    FROM warehouses AS w
    JOIN pos2warehouserel AS r ON r.targetpk = w.pk
    JOIN pointofservice AS s ON s.pk = r.sourcepk
), matches AS (
    SELECT lookup,
        (SELECT count(*) FROM ends WHERE ends.kind = starts.kind AND pk = link) AS found,
        (SELECT count(*) FROM ends WHERE ends.kind = starts.kind AND pk = link AND is_live) AS found_live
    FROM starts
)
SELECT lookup,
    count(found) AS base_rows,
    count(*) FILTER (found = 0) AS unmatched_rows,
    count(*) FILTER (found > 1) AS multiplied_rows,
    coalesce(sum(if(found = 0, 1, found)), 0)::BIGINT AS rows_any_version,
    coalesce(sum(if(found_live = 0, 1, found_live)), 0)::BIGINT AS rows_live_only
FROM (SELECT unnest(['status', 'type', 'reason', 'store_path', 'mode', 'product']) AS lookup)
LEFT JOIN matches USING (lookup)
GROUP BY ALL
