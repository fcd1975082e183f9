-- Null, missing-token, number, padded and other cells per raw column, all rows.
WITH cells AS (
SELECT 'age' AS column_name, age AS v FROM visit_records
UNION ALL
SELECT 'updrs_iii_total' AS column_name, updrs_iii_total AS v FROM visit_records
UNION ALL
SELECT 'disease_duration' AS column_name, disease_duration AS v FROM visit_records
UNION ALL
SELECT 'u_speech' AS column_name, u_speech AS v FROM visit_records
UNION ALL
SELECT 'u_facial_expression' AS column_name, u_facial_expression AS v FROM visit_records
UNION ALL
SELECT 'u_tremor_head' AS column_name, u_tremor_head AS v FROM visit_records
UNION ALL
SELECT 'levodopa_equiv' AS column_name, levodopa_equiv AS v FROM visit_records
UNION ALL
SELECT 'hoehn_yahr' AS column_name, hoehn_yahr AS v FROM visit_records
)
SELECT column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v = '-') AS n_dash,
       count(*) FILTER (WHERE v <> '-' AND regexp_full_match(v, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(v) AS DOUBLE))) AS n_number,
       count(*) FILTER (WHERE v <> '-' AND regexp_full_match(v, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)) AND regexp_matches(v, '^\s|\s$')) AS n_padded,
       count(*) FILTER (WHERE v IS NOT NULL AND v <> '-' AND NOT coalesce(regexp_full_match(v, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(v) AS DOUBLE)), false)) AS n_other
FROM cells GROUP BY column_name
