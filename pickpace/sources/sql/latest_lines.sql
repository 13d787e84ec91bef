-- The highest live version of each pk of orderentries, once.
-- uses: live_lines
SELECT DISTINCT ON (pk) * FROM live_lines ORDER BY pk, version_no DESC
