-- The highest live version of each pk of orders_all, once.
-- uses: live_orders
SELECT DISTINCT ON (pk) * FROM live_orders ORDER BY pk, version_no DESC
