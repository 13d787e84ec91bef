-- Every combination of a live warehouse, link and store, with the store's location if it has one.
SELECT
    warehouse.pk AS p_warehouse,
    store.p_storenumber AS store_no,
    store.p_name AS store_name,
    store.p_address AS store_address,
    location_code,
    location_name,
    state_name AS state,
    store_located_state_code AS state_abv,
    location_timezone
FROM (FROM warehouses WHERE cir_iscurrent AND NOT cir_isdeleted) AS warehouse
JOIN (FROM pos2warehouserel WHERE cir_iscurrent AND NOT cir_isdeleted) AS link ON link.targetpk = warehouse.pk
JOIN (FROM pointofservice WHERE cir_iscurrent AND NOT cir_isdeleted) AS store ON store.pk = link.sourcepk
LEFT JOIN dim_location ON location_code = store.p_storenumber
