-- The rows of enumerationvalues that the feed flags as current and not deleted. A pk may have several.
SELECT * FROM enumerationvalues WHERE cir_iscurrent AND NOT cir_isdeleted
