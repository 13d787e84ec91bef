-- Records that don't have exactly one current row, on their newest version.
WITH versions AS (
    SELECT 'orders_all' AS table_name, pk, version_no, cir_iscurrent FROM orders_all
    UNION ALL SELECT 'orderentries', pk, version_no, cir_iscurrent FROM orderentries
    UNION ALL SELECT 'consignments', pk, version_no, cir_iscurrent FROM consignments
    UNION ALL SELECT 'consignmententries', pk, version_no, cir_iscurrent FROM consignmententries
    UNION ALL SELECT 'addresses', pk, version_no, cir_iscurrent FROM addresses
    UNION ALL SELECT 'warehouses', pk, version_no, cir_iscurrent FROM warehouses
    UNION ALL SELECT 'pos2warehouserel', pk, version_no, cir_iscurrent FROM pos2warehouserel
    UNION ALL SELECT 'pointofservice', pk, version_no, cir_iscurrent FROM pointofservice
    UNION ALL SELECT 'enumerationvalues', pk, version_no, cir_iscurrent FROM enumerationvalues
), records AS (
    SELECT table_name, pk,
        count(*) FILTER (cir_iscurrent) AS current_rows,
        count(DISTINCT version_no) FILTER (cir_iscurrent) AS current_versions,
        max(version_no) AS newest_version,
        arg_max(cir_iscurrent, version_no) AS newest_is_current
    FROM versions
    GROUP BY ALL
)
SELECT table_name, pk,
    CASE
        WHEN current_rows = 0 THEN 'no_current'
        WHEN current_versions > 1 THEN 'several_current'
        WHEN NOT newest_is_current THEN 'stale_current'
        ELSE 'repeated_current'
    END AS problem,
    current_rows, current_versions, newest_version
FROM records
WHERE NOT (current_rows = 1 AND newest_is_current)
