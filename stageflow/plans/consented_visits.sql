-- Current visits allowed by consent, speech measures only under full consent.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
reg AS (
    SELECT NULLIF(upper(trim(participant_code)), '') AS code, consent, withdrawn_at FROM participants
    QUALIFY row_number() OVER (
        PARTITION BY code
        ORDER BY CASE consent WHEN 'full' THEN 2 WHEN 'no_speech' THEN 1 ELSE 0 END, withdrawn_at NULLS FIRST, consent) = 1
)
SELECT c.record_id, r.code AS participant_code, c.site_code, c.visit_ts, r.consent,
       CASE WHEN r.consent = 'full' THEN c.speech_reading END AS speech_reading,
       CASE WHEN r.consent = 'full' THEN c.speech_monologue END AS speech_monologue
FROM cur c JOIN reg r ON NULLIF(upper(trim(c.participant_code)), '') = r.code
WHERE r.consent IN ('full', 'no_speech') OR c.visit_ts < r.withdrawn_at
