-- Cancelled consignments and their value, replaced or lost, per week and reason.
-- uses: latest_consignments, latest_entries, latest_lines, latest_codes, fiscal_days
WITH worth AS (
    SELECT p_consignment, sum(e.p_quantity * (p_totalprice::DOUBLE / l.p_quantity)) AS amount
    FROM latest_entries AS e
    JOIN latest_lines AS l ON l.pk = p_orderentry AND l.p_quantity > 0
    GROUP BY ALL
), cancelled AS (
    SELECT fy_pw, reason.code AS reject_reason, amount,
        EXISTS (FROM latest_consignments WHERE p_replaces = c.pk) AS taken_over
    FROM latest_consignments AS c
    LEFT JOIN worth ON p_consignment = c.pk
    LEFT JOIN latest_codes AS reason ON reason.pk = p_rejectreason
    LEFT JOIN fiscal_days ON calendar_date = cancel_ts::DATE
    WHERE cancel_ts IS NOT NULL
)
SELECT fy_pw, reject_reason,
    count(*) AS consignments,
    count(*) FILTER (taken_over) AS replaced,
    coalesce(sum(amount) FILTER (taken_over), 0) AS value_replaced,
    coalesce(sum(amount) FILTER (NOT taken_over), 0) AS value_lost
FROM cancelled
GROUP BY ALL
