-- Consignment numbers found in exactly one of the two open-order reports.
-- uses: open_orders, open_entry_matches, order_line_results, live_consignments
WITH gap AS (
    (SELECT conno AS con_no, 'open_orders' AS only_in FROM open_orders
     EXCEPT SELECT con_no, 'open_orders' FROM open_entry_matches)
    UNION ALL
    (SELECT con_no, 'open_order_attributes' FROM open_entry_matches
     EXCEPT SELECT conno, 'open_order_attributes' FROM open_orders)
)
SELECT con_no, only_in,
    (SELECT max(order_age) FROM open_orders WHERE conno = con_no) AS order_age,
    con_no IN (SELECT p_code FROM live_consignments SEMI JOIN order_line_results ON ord_pk = p_order)
        AS order_has_results
FROM gap
