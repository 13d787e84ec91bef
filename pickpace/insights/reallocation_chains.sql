-- Chains walked outwards from their first attempts; what no walk reaches hangs on a circle.
-- uses: latest_consignments
WITH RECURSIVE walks AS (
    SELECT pk, pk AS root_pk, sent_ts AS root_sent, 0 AS hops
    FROM latest_consignments
    WHERE p_replaces IS NULL OR p_replaces NOT IN (SELECT pk FROM latest_consignments)
    UNION ALL
    SELECT c.pk, root_pk, root_sent, hops + 1 FROM walks JOIN latest_consignments AS c ON c.p_replaces = walks.pk
)
SELECT pk AS con_pk, root_pk, hops, date_diff('minute', root_sent, sent_ts) AS minutes_lost, root_pk IS NULL AS cyclic
FROM latest_consignments
LEFT JOIN walks USING (pk)
WHERE p_replaces IS NOT NULL
