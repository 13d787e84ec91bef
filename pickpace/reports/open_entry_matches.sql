-- The matches whose consignment is neither cancelled nor finished.
-- uses: entry_matches, finished_statuses
SELECT * FROM entry_matches WHERE cancel_ts IS NULL AND status NOT IN (FROM finished_statuses)
