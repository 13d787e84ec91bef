-- The consignments whose highest version is open.
-- uses: newest_consignments, latest_codes, finished_statuses
SELECT c.pk AS con_pk, p_code AS con_no, p_warehouse, stage.code AS status, kind.code AS ofc_type, sent_ts,
    c.modifiedts AS last_change
FROM newest_consignments AS c
JOIN latest_codes AS stage ON stage.pk = p_status
LEFT JOIN latest_codes AS kind ON kind.pk = p_ofcorderdeliverytype
WHERE cancel_ts IS NULL AND stage.code NOT IN (FROM finished_statuses)
