-- Current records whose code matches no registered participant.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
reg AS (SELECT DISTINCT NULLIF(upper(trim(participant_code)), '') AS code FROM participants)
SELECT record_id, site_code, participant_code,
       CASE WHEN NULLIF(upper(trim(participant_code)), '') IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM cur WHERE NULLIF(upper(trim(participant_code)), '') IS NULL OR NULLIF(upper(trim(participant_code)), '') NOT IN (SELECT code FROM reg WHERE code IS NOT NULL)
