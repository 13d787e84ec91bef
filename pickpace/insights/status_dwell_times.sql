-- The sorted lengths of the stays in each status, read at the middle and at nine tenths.
-- uses: consignment_status_history
WITH stays AS (
    SELECT *, if(valid_to >= valid_from, date_diff('microsecond', valid_from, valid_to) // 1000000, NULL) AS seconds
    FROM consignment_status_history
)
SELECT p_warehouse, status,
    count(*) AS spells,
    count(*) - count(valid_to) AS unfinished,
    count(seconds) AS measured,
    list(seconds ORDER BY seconds NULLS LAST)[(count(seconds) + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds NULLS LAST)[(9 * count(seconds) + 9) // 10] AS p90_seconds,
    avg(seconds) AS mean_seconds
FROM stays
GROUP BY p_warehouse, status
