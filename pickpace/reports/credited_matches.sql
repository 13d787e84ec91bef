-- The matches that pick success counts, with the measures that don't count zeroed.
-- uses: entry_matches, waiting_statuses
SELECT *,
    CASE
        WHEN ofc_type IS NULL OR reject_reason = 'CANCELLED_BY_CUSTOMER' THEN ['count', 'assigned', 'completed']
        WHEN ofc_type = 'INSTORE_PICKUP' THEN if(status = 'CANCELLED', ['count'], [])
        WHEN status = 'PICKED' THEN ['count', 'assigned', 'completed']
        WHEN status = 'CANCELLED' THEN ['count', 'completed']
        ELSE []
    END AS zeroed,
    if(list_contains(zeroed, 'count'), NULL, row(con_no, activity_ts, status, reject_reason)) AS credited_consignment,
    if(list_contains(zeroed, 'assigned'), 0, assigned) AS credited_assigned,
    if(list_contains(zeroed, 'completed'), 0, completed) AS credited_completed
FROM entry_matches
WHERE activity_ts >= DATE '2023-01-01'
    AND p_fraudulent != 1
    AND store_no IS NOT NULL
    AND status NOT IN (FROM waiting_statuses)
