-- Runs of neighbouring trading days on which a store kept fewer than nine in ten pickup promises.
-- uses: cc_sla
WITH days AS (
    SELECT location_code, stw_date, sum(total_con_count) AS due, sum(sla_achieved_count) AS kept,
        row_number() OVER (PARTITION BY location_code ORDER BY stw_date DESC) AS days_back
    FROM cc_sla
    GROUP BY location_code, stw_date
), bad AS (
    SELECT *, days_back - row_number() OVER (PARTITION BY location_code ORDER BY stw_date DESC) AS streak
    FROM days
    WHERE kept * 10 < due * 9
)
SELECT location_code, min(stw_date) AS first_day, max(stw_date) AS last_day, count(*) AS bad_days,
    sum(due - kept)::BIGINT AS missed,
    min(days_back) = 1 AS ongoing
FROM bad
GROUP BY location_code, streak
