-- Unfinished consignments and their units per week of packing, day of activity, store and delivery type.
-- uses: open_entry_matches
SELECT fy_pw, activity_ts::DATE AS fk_created_date, state, state_abv, store_no, ofc_type,
    count(DISTINCT row(con_no, activity_ts, status, reject_reason)) AS consignments,
    sum(assigned)::BIGINT AS units_assigned,
    sum(completed)::BIGINT AS units_completed
FROM open_entry_matches
GROUP BY ALL
