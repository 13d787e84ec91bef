-- The rows of orders_all that the feed flags as current and not deleted. A pk may have several.
SELECT * FROM orders_all WHERE cir_iscurrent AND NOT cir_isdeleted
