-- Per cohort, the share of participants still below stage 3 as days since their first visit pass (Kaplan-Meier).
WITH cur AS (
    SELECT NULLIF(upper(trim(participant_code)), '') AS pc, * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
staged AS (
    SELECT pc, record_id, visit_ts,
           COALESCE(CASE WHEN regexp_full_match(updrs_iii_total, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(updrs_iii_total) AS DOUBLE)) THEN TRY_CAST(trim(updrs_iii_total) AS DOUBLE) END, 0.0) AS updrs,
           COALESCE(CASE WHEN regexp_full_match(hoehn_yahr, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(hoehn_yahr) AS DOUBLE)) THEN TRY_CAST(trim(hoehn_yahr) AS DOUBLE) END, 0.0) AS stage
    FROM cur WHERE pc IS NOT NULL
),
v AS (SELECT pc, record_id, visit_ts, (updrs > 50 OR stage >= 3) AS advanced FROM staged),
people AS (
    SELECT regexp_extract(pc, '^([^0-9]*)', 1) AS cohort, min(visit_ts)::DATE AS first_day, bool_or(advanced) AS reached,
           COALESCE(min(visit_ts) FILTER (advanced), max(visit_ts))::DATE AS last_day
    FROM v GROUP BY pc HAVING NOT arg_min(advanced, (visit_ts, record_id))
),
f AS (SELECT cohort, last_day - first_day AS day, reached FROM people),
days AS (SELECT cohort, day, count(*) FILTER (reached) AS n_reached FROM f GROUP BY ALL HAVING count(*) FILTER (reached) > 0),
risk AS (
    SELECT d.cohort, d.day, (SELECT count(*) FROM f WHERE f.cohort = d.cohort AND f.day >= d.day) AS n_at_risk, d.n_reached FROM days d
)
SELECT cohort, day, n_at_risk, n_reached,
       product(1 - n_reached / n_at_risk) OVER (PARTITION BY cohort ORDER BY day) AS share_below
FROM risk
