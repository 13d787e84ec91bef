-- Every consignment checked against every day.
-- uses: warehouse_stays
SELECT p_warehouse, report_date,
    count(*) FILTER (first_day = report_date) AS arrived,
    count(*) FILTER (last_day = report_date) AS finished,
    count(*) FILTER (first_day <= report_date AND last_day > report_date) AS backlog
FROM (
    SELECT p_warehouse, sent_ts::DATE AS first_day, greatest(finish_ts, sent_ts)::DATE AS last_day,
        unnest(generate_series(DATE '2023-01-01', DATE '2024-05-12', INTERVAL 1 DAY))::DATE AS report_date
    FROM warehouse_stays
)
GROUP BY ALL
