-- One row per run of a consignment's neighbouring, undeleted versions with the same status.
-- uses: latest_codes
WITH versions AS (
    SELECT *,
        lead(modifiedts) OVER (PARTITION BY pk ORDER BY version_no) AS next_change,
        row_number() OVER (PARTITION BY pk ORDER BY version_no)
            - row_number() OVER (PARTITION BY pk, p_status, cir_isdeleted ORDER BY version_no) AS run
    FROM (SELECT DISTINCT * FROM consignments)
)
SELECT v.pk AS con_pk,
    min(v.version_no) AS first_version,
    first(p_warehouse ORDER BY v.version_no) AS p_warehouse,
    code AS status,
    first(v.modifiedts ORDER BY v.version_no) AS valid_from,
    last(next_change ORDER BY v.version_no) AS valid_to,
    count(*) AS versions
FROM versions AS v
LEFT JOIN latest_codes ON latest_codes.pk = p_status
WHERE NOT v.cir_isdeleted
GROUP BY v.pk, p_status, code, run
