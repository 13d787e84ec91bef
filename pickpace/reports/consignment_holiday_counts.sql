-- Distinct holidays, in the states of its stores, during the lifetime of each consignment number.
-- uses: live_consignments, live_store_paths
WITH holidays AS (SELECT calendar_date, unnest(holiday_states) AS closed_state FROM dim_date)
SELECT p_code AS con_no,
    (count(DISTINCT calendar_date) FILTER (
        calendar_date BETWEEN sent_ts::DATE AND coalesce(cancel_ts::DATE, packed_ts::DATE, DATE '2024-05-13')
    ))::INTEGER AS lifetime_count_ph
FROM live_consignments
LEFT JOIN live_store_paths USING (p_warehouse)
LEFT JOIN holidays ON closed_state = state_abv
GROUP BY ALL
