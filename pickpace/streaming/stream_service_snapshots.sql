-- Pickups due and open consignments per state, from the versions that had been loaded by each of four Mondays.
-- uses: consignment_versions, fair_promises, unfinished_versions
WITH known AS (
    SELECT as_of, pk, max(version_no) AS version_no
    FROM consignment_versions
    JOIN generate_series(TIMESTAMP '2024-04-29', TIMESTAMP '2024-05-20', INTERVAL 7 DAY) AS presents(as_of)
        ON cir_loadedts <= as_of
    GROUP BY ALL
), pickups AS (
    SELECT DISTINCT as_of, state_name AS state, fy_pw, location_code, promise, coalesce(kept, false) AS kept
    FROM fair_promises
    JOIN known USING (pk, version_no)
    WHERE NOT cir_isdeleted AND (ready_ts IS NOT NULL OR promise_ts < as_of)
), unfinished AS (
    SELECT as_of, state, conno, max(as_of::DATE - order_date) AS order_age
    FROM unfinished_versions
    JOIN known USING (pk, version_no)
    WHERE NOT cir_isdeleted
    GROUP BY ALL
)
SELECT as_of, state,
    count(kept) AS pickups_due,
    count(*) FILTER (kept) AS pickups_on_time,
    count(conno) AS open_consignments,
    avg(order_age) AS mean_order_age
FROM (FROM pickups UNION ALL BY NAME FROM unfinished)
GROUP BY ALL
