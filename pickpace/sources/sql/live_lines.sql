-- The rows of orderentries that the feed flags as current and not deleted. A pk may have several.
SELECT * FROM orderentries WHERE cir_iscurrent AND NOT cir_isdeleted
