-- The rows of consignments that the feed flags as current and not deleted. A pk may have several.
-- uses: consignment_versions
SELECT * FROM consignment_versions WHERE cir_iscurrent AND NOT cir_isdeleted
