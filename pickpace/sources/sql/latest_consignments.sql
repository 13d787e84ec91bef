-- The highest live version of each pk of consignments, once.
-- uses: live_consignments
SELECT DISTINCT ON (pk) * FROM live_consignments ORDER BY pk, version_no DESC
