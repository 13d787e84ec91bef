-- The rows of each order feed by the first outcome that applies to them.
WITH feed_rows AS (
    SELECT 'orders_all' AS table_name, pk, version_no, false AS unlinked,
        least(p_subtotal, p_totaldiscounts) AS lowest, false AS early
    FROM orders_all
    UNION ALL
    SELECT 'orderentries', pk, version_no, p_order IS NULL, least(p_quantity, p_totalprice), false FROM orderentries
    UNION ALL
    SELECT 'consignments', pk, version_no, p_order IS NULL, p_shippitprice,
        least(p_pickconfirmdate, p_packeddate, p_readyforpickupdate, p_canceldate) < p_senttowarehousedate
    FROM consignments
    UNION ALL
    SELECT 'consignmententries', pk, version_no, p_consignment IS NULL OR p_orderentry IS NULL,
        least(p_quantity, p_shippedquantity), false
    FROM consignmententries
)
SELECT table_name,
    CASE
        WHEN copy > 1 THEN 'repeat'
        WHEN unlinked THEN 'missing_link'
        WHEN lowest < 0 THEN 'negative_amount'
        WHEN early THEN 'time_order'
        ELSE 'accepted'
    END AS outcome,
    count(*) AS row_count
FROM (SELECT *, row_number() OVER (PARTITION BY table_name, pk, version_no) AS copy FROM feed_rows)
GROUP BY ALL
