-- Due time and outcome per consignment, status and store, for activity since June 2023.
-- uses: due_time_matches
SELECT * EXCLUDE (status)
FROM (
    SELECT status, financial_year, fy_pw, fyp_rank, store_no, store_name, ord_no, con_no, carrier, state,
        stw_date, packed_date, promise_date, con_delivery_cost, ofc_type, con_count,
        sum(assigned)::BIGINT AS wk_p_qty,
        sum(completed)::BIGINT AS wk_s_qty,
        stw_tz_adj, packed_tz_adj, day_of_wk, tz_adj_due_ts, c_failed_fulfilment_sla
    FROM (
        SELECT *, (dense_rank() OVER (ORDER BY fy_pw DESC NULLS FIRST))::INTEGER AS fyp_rank
        FROM due_time_matches
        WHERE activity_ts >= DATE '2023-06-01'
    )
    GROUP BY ALL
)
