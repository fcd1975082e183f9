-- Each request with a participant code beside that participant's last visit before it.
WITH cur AS (
    SELECT NULLIF(upper(trim(participant_code)), '') AS pc, * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
v AS (
    SELECT pc, record_id, visit_ts,
           CASE WHEN regexp_full_match(age, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(age) AS DOUBLE)) THEN TRY_CAST(trim(age) AS DOUBLE) END AS age,
           CASE WHEN regexp_full_match(updrs_iii_total, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(updrs_iii_total) AS DOUBLE)) THEN TRY_CAST(trim(updrs_iii_total) AS DOUBLE) END AS updrs,
           CASE WHEN regexp_full_match(levodopa_equiv, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(levodopa_equiv) AS DOUBLE)) THEN TRY_CAST(trim(levodopa_equiv) AS DOUBLE) END AS levodopa
    FROM cur WHERE pc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY pc, visit_ts ORDER BY record_id DESC) = 1
),
r AS (
    SELECT request_id, requested_at, NULLIF(upper(trim(participant_code)), '') AS pc,
           CASE WHEN isfinite(age) THEN age END AS age, CASE WHEN isfinite(updrs_iii) THEN updrs_iii END AS updrs,
           CASE WHEN isfinite(levodopa_mg_day) THEN levodopa_mg_day END AS levodopa
    FROM score_requests
    QUALIFY row_number() OVER (PARTITION BY request_id) = 1
)
SELECT r.request_id, r.pc AS participant_code, v.record_id, v.visit_ts,
       r.age - v.age AS age_diff, r.updrs - v.updrs AS updrs_diff, r.levodopa - v.levodopa AS levodopa_diff
FROM r ASOF LEFT JOIN v ON r.pc = v.pc AND r.requested_at >= v.visit_ts
WHERE r.pc IS NOT NULL
