-- The rows of addresses that the feed flags as current and not deleted. A pk may have several.
SELECT * FROM addresses WHERE cir_iscurrent AND NOT cir_isdeleted
