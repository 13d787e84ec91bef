-- The click-and-collect report over each consignment's highest version.
-- uses: due_promises, newest_consignments
SELECT fy_pw, stw_date,
    count(DISTINCT promise) AS total_con_count,
    state_name, location_code, location_name,
    count(DISTINCT promise) FILTER (kept) AS sla_achieved_count
FROM due_promises
SEMI JOIN newest_consignments USING (pk, version_no)
GROUP BY ALL
