-- The highest live version of each pk of consignmententries, once.
-- uses: live_entries
SELECT DISTINCT ON (pk) * FROM live_entries ORDER BY pk, version_no DESC
