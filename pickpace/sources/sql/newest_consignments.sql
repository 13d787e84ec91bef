-- The highest version of each consignment whatever its current flag says, unless that version is a deletion.
-- uses: consignment_versions
SELECT * FROM (SELECT DISTINCT ON (pk) * FROM consignment_versions ORDER BY pk, version_no DESC) WHERE NOT cir_isdeleted
