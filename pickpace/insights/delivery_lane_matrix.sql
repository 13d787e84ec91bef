-- Deliveries and passes per pair of cleaned states.
-- uses: fulfilment_sla_detail
WITH codes AS (
    SELECT upper(state_name) AS spelled_out, min(store_located_state_code) AS code FROM dim_location GROUP BY ALL
), cleaned AS (
    SELECT nullif(upper(trim(from_state, ' ')), '') AS origin, nullif(upper(trim(dest_state, ' ')), '') AS destination,
        con_no, pass_1day, pass_2day
    FROM fulfilment_sla_detail
), lanes AS (
    SELECT coalesce(a.code, origin) AS from_state, coalesce(b.code, destination) AS dest_state,
        count(DISTINCT con_no) AS consignments,
        count(DISTINCT con_no) FILTER (pass_1day = 1) AS within_1day,
        count(DISTINCT con_no) FILTER (pass_2day = 1) AS within_2day
    FROM cleaned
    LEFT JOIN codes AS a ON a.spelled_out = origin
    LEFT JOIN codes AS b ON b.spelled_out = destination
    GROUP BY ALL
)
SELECT *,
    consignments / sum(consignments) OVER (PARTITION BY from_state) AS origin_share,
    from_state != dest_state AS interstate
FROM lanes
