-- Each record's latest version.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
)
SELECT record_id, exported_at, participant_code, site_code, hoehn_yahr, updrs_iii_total FROM cur
