-- The highest live version of each pk of enumerationvalues, once.
-- uses: live_codes
SELECT DISTINCT ON (pk) * FROM live_codes ORDER BY pk, version_no DESC
