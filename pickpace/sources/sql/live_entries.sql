-- The rows of consignmententries that the feed flags as current and not deleted. A pk may have several.
SELECT * FROM consignmententries WHERE cir_iscurrent AND NOT cir_isdeleted
