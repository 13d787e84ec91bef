-- Each warehouse in use with the store numbers on its live paths.
-- uses: latest_consignments, live_store_paths
SELECT used.p_warehouse, store_no,
    count(path.p_warehouse) AS live_paths,
    (SELECT count(DISTINCT store_no) FROM live_store_paths WHERE p_warehouse = used.p_warehouse) AS stores_of_warehouse,
    state_abv, location_timezone, used.consignments
FROM (SELECT p_warehouse, count(*) AS consignments FROM latest_consignments GROUP BY ALL) AS used
LEFT JOIN live_store_paths AS path ON path.p_warehouse = used.p_warehouse
GROUP BY used.p_warehouse, store_no, state_abv, location_timezone, used.consignments
