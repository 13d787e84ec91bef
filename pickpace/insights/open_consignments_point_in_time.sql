-- For each Monday, the consignments whose highest version made before it was open.
-- uses: consignment_versions, latest_codes, finished_statuses
WITH states AS (
    SELECT DISTINCT ON (pk, snapshot_date) snapshot_date, p_status, sent_ts, cancel_ts, cir_isdeleted AS deleted
    FROM (
        SELECT *, unnest(generate_series(DATE '2023-01-02', DATE '2024-05-13', INTERVAL 7 DAY))::DATE AS snapshot_date
        FROM consignment_versions
    )
    WHERE modifiedts < snapshot_date
    ORDER BY version_no DESC
)
SELECT snapshot_date, code AS status,
    count(*) AS open_consignments,
    count(*) FILTER (snapshot_date - sent_ts::DATE > 7) AS older_than_7_days
FROM states
JOIN latest_codes ON pk = p_status
WHERE NOT deleted AND cancel_ts IS NULL AND code NOT IN (FROM finished_statuses)
GROUP BY ALL
