-- Each original order with the consignments that any version shows as sent within an hour of it.
SELECT o.pk AS ord_pk, createdts,
    count(DISTINCT c.pk) AS consignments,
    min(p_senttowarehousedate) AS first_sent,
    count(c.pk) = 0 AS stalled
FROM orders_all AS o
LEFT JOIN consignments AS c
    ON p_order = o.pk AND p_senttowarehousedate BETWEEN createdts AND createdts + INTERVAL 60 MINUTE
WHERE p_originalversion IS NULL
GROUP BY ALL
