-- Unfinished versions of consignments, once for every version of their status, type and store path.
-- uses: live_orders, consignment_versions, fiscal_days, finished_statuses
WITH recent_orders AS (
    SELECT pk AS p_order, fy_pw, calendar_date AS order_date
    FROM live_orders
    JOIN fiscal_days ON calendar_date = createdts::DATE AND accounting_year >= 2023
), unfinished AS (
    SELECT pk AS p_status FROM enumerationvalues ANTI JOIN finished_statuses USING (code)
), places AS (
    SELECT warehouses.pk AS p_warehouse, state_name AS state, store_located_state_code AS state_abv
    FROM warehouses
    LEFT JOIN pos2warehouserel ON targetpk = warehouses.pk
    LEFT JOIN pointofservice ON pointofservice.pk = sourcepk
    LEFT JOIN dim_location ON location_code = p_storenumber
)
SELECT c.pk, c.version_no, c.cir_iscurrent, c.cir_isdeleted,
    fy_pw, state, state_abv, kind.code AS ofc_type, order_date, p_code AS conno
FROM consignment_versions AS c
JOIN recent_orders USING (p_order)
JOIN unfinished USING (p_status)
LEFT JOIN places USING (p_warehouse)
LEFT JOIN enumerationvalues AS kind ON kind.pk = p_ofcorderdeliverytype
WHERE cancel_ts IS NULL
