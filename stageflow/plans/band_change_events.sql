-- Visits whose band differs from the participant's previous visit.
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

, p AS (SELECT NULLIF(upper(trim(participant_code)), '') AS pc, * FROM cleaned WHERE NULLIF(upper(trim(participant_code)), '') IS NOT NULL),
b AS (SELECT pc, record_id, visit_ts, CASE WHEN CASE WHEN updrs_iii > 50 THEN greatest(hoehn_yahr, 3.5) WHEN updrs_iii > 30 THEN greatest(hoehn_yahr, 2.5) ELSE hoehn_yahr END < 1 THEN 0 WHEN CASE WHEN updrs_iii > 50 THEN greatest(hoehn_yahr, 3.5) WHEN updrs_iii > 30 THEN greatest(hoehn_yahr, 2.5) ELSE hoehn_yahr END < 2 THEN 1 WHEN CASE WHEN updrs_iii > 50 THEN greatest(hoehn_yahr, 3.5) WHEN updrs_iii > 30 THEN greatest(hoehn_yahr, 2.5) ELSE hoehn_yahr END < 3 THEN 2 WHEN CASE WHEN updrs_iii > 50 THEN greatest(hoehn_yahr, 3.5) WHEN updrs_iii > 30 THEN greatest(hoehn_yahr, 2.5) ELSE hoehn_yahr END < 4 THEN 3 ELSE 4 END AS band FROM p),
l AS (SELECT *, lag(band) OVER (PARTITION BY pc ORDER BY visit_ts, record_id) AS previous_band FROM b)
SELECT pc AS participant_code, record_id, visit_ts, CAST(previous_band AS INTEGER) AS previous_band,
       CAST(band AS INTEGER) AS band, band > previous_band AS worsened
FROM l WHERE previous_band IS NOT NULL AND band <> previous_band
