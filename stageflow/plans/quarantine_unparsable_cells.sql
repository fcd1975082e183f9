-- Raw cells of current records that are neither missing nor a number.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
cells AS (
SELECT record_id, site_code, 'age' AS column_name, age AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'updrs_iii_total' AS column_name, updrs_iii_total AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'disease_duration' AS column_name, disease_duration AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'u_speech' AS column_name, u_speech AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'u_facial_expression' AS column_name, u_facial_expression AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'u_tremor_head' AS column_name, u_tremor_head AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'levodopa_equiv' AS column_name, levodopa_equiv AS raw_value FROM cur
UNION ALL
SELECT record_id, site_code, 'hoehn_yahr' AS column_name, hoehn_yahr AS raw_value FROM cur
)
SELECT record_id, site_code, column_name, raw_value FROM cells
WHERE raw_value IS NOT NULL AND raw_value <> '-' AND NOT coalesce(regexp_full_match(raw_value, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(raw_value) AS DOUBLE)), false)
