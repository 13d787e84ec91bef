-- Pick success per week of packing, day of activity, store and delivery type.
-- uses: credited_matches
SELECT fy_pw, activity_ts::DATE AS fk_created_date, state, state_abv, store_no, ofc_type,
    count(DISTINCT credited_consignment) AS consignments,
    sum(credited_assigned)::BIGINT AS units_assigned,
    sum(credited_completed)::BIGINT AS units_completed,
    sum(net_sales) AS wk_net_sales
FROM credited_matches
GROUP BY ALL
