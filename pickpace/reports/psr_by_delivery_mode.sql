-- Pick success once for every version of the order's delivery mode.
-- uses: credited_matches
SELECT fy_pw, activity_ts::DATE AS fk_created_date, state, state_abv, store_no, ofc_type, mode.code AS delivery_mode,
    count(DISTINCT credited_consignment) AS consignments,
    sum(credited_assigned)::BIGINT AS units_assigned,
    sum(credited_completed)::BIGINT AS units_completed,
    sum(net_sales) AS wk_net_sales
FROM credited_matches
LEFT JOIN enumerationvalues AS mode ON mode.pk = p_deliverymode
GROUP BY ALL
