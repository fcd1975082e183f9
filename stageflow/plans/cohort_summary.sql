-- Per-cohort summary of current visit records.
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

SELECT CASE WHEN NULLIF(upper(trim(participant_code)), '') IS NOT NULL THEN regexp_extract(NULLIF(upper(trim(participant_code)), ''), '^([^0-9]*)', 1) END AS cohort, count(*) AS n_records, count(DISTINCT NULLIF(upper(trim(participant_code)), '')) AS n_participants,
       count(*) FILTER (WHERE hoehn_yahr > 0) AS n_staged, avg(updrs_iii) AS mean_updrs, avg(hoehn_yahr) AS mean_stage,
       count(*) FILTER (WHERE updrs_iii_total IS NULL OR updrs_iii_total = '-') AS n_total_missing
FROM cleaned GROUP BY 1
