-- Distinct orders and consignments per week and delivery mode.
-- uses: worked_pairs
SELECT fy_pw, count(DISTINCT ord_no) AS count_ord_no, count(DISTINCT con_no) AS count_con_no, delivery_mode
FROM worked_pairs
GROUP BY ALL
