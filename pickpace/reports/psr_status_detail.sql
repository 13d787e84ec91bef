-- Pick success per activity time, status and reject reason.
-- uses: credited_matches
SELECT fy_pw, fyp_rank, activity_ts, store_no, ofc_type, status, reject_reason,
    count(DISTINCT credited_consignment) AS con_count,
    sum(credited_assigned)::BIGINT AS wk_p_qty,
    sum(credited_completed)::BIGINT AS wk_s_qty,
    sum(net_sales) AS wk_net_sales
FROM (SELECT *, (dense_rank() OVER (ORDER BY fy_pw DESC NULLS FIRST))::INTEGER AS fyp_rank FROM credited_matches)
GROUP BY ALL
