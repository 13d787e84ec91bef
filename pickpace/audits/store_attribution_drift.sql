-- Consignments per week and store, by the store paths in force when they were sent and by the live ones.
-- uses: latest_consignments, live_store_paths, fiscal_days
WITH sent AS (
    SELECT pk AS con_pk, p_warehouse, sent_ts FROM latest_consignments WHERE sent_ts IS NOT NULL
), stores_then AS (
    SELECT DISTINCT con_pk, sent_ts, s.p_storenumber AS store_no, true AS served_then
    FROM sent
    JOIN warehouses AS w ON w.pk = p_warehouse
    JOIN pos2warehouserel AS l ON l.targetpk = w.pk
    JOIN pointofservice AS s ON s.pk = l.sourcepk
    WHERE w.modifiedts <= sent_ts AND l.modifiedts <= sent_ts AND s.modifiedts <= sent_ts
        AND NOT (w.cir_isdeleted OR l.cir_isdeleted OR s.cir_isdeleted)
        AND w.version_no = (SELECT max(version_no) FROM warehouses WHERE pk = w.pk AND modifiedts <= sent_ts)
        AND l.version_no = (SELECT max(version_no) FROM pos2warehouserel WHERE pk = l.pk AND modifiedts <= sent_ts)
        AND s.version_no = (SELECT max(version_no) FROM pointofservice WHERE pk = s.pk AND modifiedts <= sent_ts)
), stores_now AS (
    SELECT DISTINCT con_pk, sent_ts, store_no, true AS served_now FROM sent JOIN live_store_paths USING (p_warehouse)
)
SELECT fy_pw, store_no,
    count(served_then) AS consignments_then,
    count(served_now) AS consignments_now,
    count(*) FILTER (served_then IS NULL) AS gained,
    count(*) FILTER (served_now IS NULL) AS lost
FROM stores_then
FULL JOIN stores_now USING (con_pk, sent_ts, store_no)
LEFT JOIN fiscal_days ON calendar_date = sent_ts::DATE
WHERE store_no IS NOT NULL
GROUP BY ALL
