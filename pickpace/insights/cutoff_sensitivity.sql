-- Late consignments per state under each pair of a cut-off hour and a due hour.
-- uses: faster_delivery
WITH packed AS (
    SELECT DISTINCT state, con_no, stw_tz_adj AS sent, packed_tz_adj AS done
    FROM faster_delivery
    WHERE con_count = 1 AND stw_tz_adj IS NOT NULL AND packed_tz_adj IS NOT NULL
), judged AS (
    SELECT *, unnest([15, 17, 19]) AS due_hour,
        [
            day FOR day IN [sent::DATE + ahead::INTEGER FOR ahead IN range(4)]
            IF isodow(day) <= 5 AND sent < day + to_hours(cutoff_hour)
        ][1] AS due_day
    FROM (SELECT *, unnest([10, 11, 12, 13, 14]) AS cutoff_hour FROM packed)
)
SELECT state, cutoff_hour, due_hour,
    count(*) AS consignments,
    count(*) FILTER (done > due_day + to_hours(due_hour)) AS late,
    late / count(*) AS late_rate
FROM judged
GROUP BY state, cutoff_hour, due_hour
