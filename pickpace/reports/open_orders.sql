-- Unfinished consignments, once for every version of their status, type and store path.
-- uses: unfinished_versions
SELECT fy_pw, state, state_abv, ofc_type, (DATE '2024-05-13' - order_date)::INTEGER AS order_age, conno
FROM unfinished_versions
WHERE cir_iscurrent AND NOT cir_isdeleted
