-- Orders that got every unit, that kept every promise, and that did both.
-- uses: reportable_orders, line_allocations, latest_consignments, latest_codes
WITH completeness AS (
    SELECT ord_pk, bool_and(units_completed >= units_ordered) AS complete
    FROM line_allocations
    WHERE units_ordered > 0
    GROUP BY ALL
), punctuality AS (
    SELECT p_order AS ord_pk,
        bool_and(coalesce(if(code = 'INSTORE_PICKUP', ready_ts, packed_ts) <= promise_ts, false)) AS punctual
    FROM latest_consignments
    LEFT JOIN latest_codes AS kind ON kind.pk = p_ofcorderdeliverytype
    WHERE cancel_ts IS NULL
    GROUP BY ALL
)
SELECT fy_pw, delivery_mode,
    count(*) AS orders,
    count(*) FILTER (complete) AS in_full,
    count(*) FILTER (punctual) AS on_time,
    count(*) FILTER (complete AND punctual) AS on_time_in_full
FROM reportable_orders
JOIN completeness USING (ord_pk)
LEFT JOIN punctuality USING (ord_pk)
GROUP BY ALL
