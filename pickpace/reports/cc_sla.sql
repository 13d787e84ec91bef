-- Distinct pickup promises of live consignments, and those kept, per week of packing, day of sending and store.
-- uses: due_promises
SELECT fy_pw, stw_date,
    count(DISTINCT promise) AS total_con_count,
    state_name, location_code, location_name,
    count(DISTINCT promise) FILTER (kept) AS sla_achieved_count
FROM due_promises
WHERE cir_iscurrent AND NOT cir_isdeleted
GROUP BY ALL
