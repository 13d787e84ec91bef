-- Distinct unfinished consignments by age band.
-- uses: open_orders
SELECT state_abv, ofc_type,
    count(*) AS open_consignments,
    count(*) FILTER (age < 2) AS days_0_1,
    count(*) FILTER (age >= 2 AND age < 4) AS days_2_3,
    count(*) FILTER (age >= 4 AND age < 8) AS days_4_7,
    count(*) FILTER (age >= 8 AND age < 31) AS days_8_30,
    count(*) FILTER (age >= 31) AS days_over_30,
    max(age) AS oldest_age
FROM (SELECT state_abv, ofc_type, conno, max(order_age) AS age FROM open_orders GROUP BY ALL)
GROUP BY ALL
