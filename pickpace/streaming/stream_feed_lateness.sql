-- Every row of the feed in the four day-long windows that hold its arrival.
SELECT time_bucket(INTERVAL 6 HOUR, cir_loadedts) - to_hours(earlier) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (delay > 3600) AS late_rows,
    max(delay) AS max_delay_seconds
FROM (
    SELECT cir_loadedts, unnest([0, 6, 12, 18]) AS earlier,
        greatest(date_diff('microsecond', modifiedts, cir_loadedts) // 1000000, 0) AS delay
    FROM consignments
)
GROUP BY ALL
