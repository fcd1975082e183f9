-- Full assessment rules on rated stages.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
cleaned AS (
    SELECT record_id, participant_code, site_code, visit_ts, updrs_iii_total,
           COALESCE(CASE WHEN regexp_full_match(age, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(age) AS DOUBLE)) THEN TRY_CAST(trim(age) AS DOUBLE) END, 0.0) AS age,
           COALESCE(CASE WHEN regexp_full_match(updrs_iii_total, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(updrs_iii_total) AS DOUBLE)) THEN TRY_CAST(trim(updrs_iii_total) AS DOUBLE) END, 0.0) AS updrs_iii,
           COALESCE(CASE WHEN regexp_full_match(disease_duration, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(disease_duration) AS DOUBLE)) THEN TRY_CAST(trim(disease_duration) AS DOUBLE) END, 0.0) AS disease_duration,
           COALESCE(CASE WHEN regexp_full_match(u_speech, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(u_speech) AS DOUBLE)) THEN TRY_CAST(trim(u_speech) AS DOUBLE) END, 0.0) AS speech_score,
           COALESCE(CASE WHEN regexp_full_match(u_facial_expression, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(u_facial_expression) AS DOUBLE)) THEN TRY_CAST(trim(u_facial_expression) AS DOUBLE) END, 0.0) AS facial_expression,
           COALESCE(CASE WHEN regexp_full_match(u_tremor_head, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(u_tremor_head) AS DOUBLE)) THEN TRY_CAST(trim(u_tremor_head) AS DOUBLE) END, 0.0) AS tremor_head,
           COALESCE(CASE WHEN regexp_full_match(levodopa_equiv, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(levodopa_equiv) AS DOUBLE)) THEN TRY_CAST(trim(levodopa_equiv) AS DOUBLE) END, 0.0) AS levodopa_mg_day,
           COALESCE(CASE WHEN regexp_full_match(hoehn_yahr, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(hoehn_yahr) AS DOUBLE)) THEN TRY_CAST(trim(hoehn_yahr) AS DOUBLE) END, 0.0) AS hoehn_yahr
    FROM cur
)

, s AS (SELECT *, CASE WHEN updrs_iii > 50 THEN greatest(hoehn_yahr, 3.5) WHEN updrs_iii > 30 THEN greatest(hoehn_yahr, 2.5) ELSE hoehn_yahr END AS stage_u FROM cleaned)
SELECT record_id, round_even((stage_u) * 100, 0) / 100 AS stage, CASE WHEN stage_u < 1 THEN 'Healthy' WHEN stage_u < 2 THEN 'Stage 1 (Mild)' WHEN stage_u < 3 THEN 'Stage 2 (Moderate)' WHEN stage_u < 4 THEN 'Stage 3 (Advanced)' ELSE 'Stage 4–5 (Severe)' END AS severity, CASE WHEN stage_u < 1 THEN '#00ff9f' WHEN stage_u < 2 THEN '#9be564' WHEN stage_u < 3 THEN '#ffd166' WHEN stage_u < 4 THEN '#ff8c42' ELSE '#ff4b4b' END AS color,
       CASE WHEN len(list_filter([CASE WHEN updrs_iii > 30 THEN 'motor' END, CASE WHEN tremor_head > 2 THEN 'tremor' END, CASE WHEN facial_expression > 2 THEN 'facial' END, CASE WHEN speech_score > 2 THEN 'speech' END, CASE WHEN disease_duration > 5 THEN 'duration' END, CASE WHEN levodopa_mg_day > 500 THEN 'medication' END], lambda x: x IS NOT NULL)) = 0 THEN ['all_low'] ELSE list_filter([CASE WHEN updrs_iii > 30 THEN 'motor' END, CASE WHEN tremor_head > 2 THEN 'tremor' END, CASE WHEN facial_expression > 2 THEN 'facial' END, CASE WHEN speech_score > 2 THEN 'speech' END, CASE WHEN disease_duration > 5 THEN 'duration' END, CASE WHEN levodopa_mg_day > 500 THEN 'medication' END], lambda x: x IS NOT NULL) END AS reasons
FROM s
