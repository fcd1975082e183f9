-- Share of missing and junk model-input and label cells per site and UTC landing month, all rows.
SELECT site_code, strftime(timezone('UTC', exported_at), '%Y-%m') AS landing_month, count(*) AS n_rows,
       sum(CASE WHEN age IS NULL OR age = '-' THEN 1 ELSE 0 END + CASE WHEN updrs_iii_total IS NULL OR updrs_iii_total = '-' THEN 1 ELSE 0 END + CASE WHEN disease_duration IS NULL OR disease_duration = '-' THEN 1 ELSE 0 END + CASE WHEN u_speech IS NULL OR u_speech = '-' THEN 1 ELSE 0 END + CASE WHEN u_facial_expression IS NULL OR u_facial_expression = '-' THEN 1 ELSE 0 END + CASE WHEN u_tremor_head IS NULL OR u_tremor_head = '-' THEN 1 ELSE 0 END + CASE WHEN levodopa_equiv IS NULL OR levodopa_equiv = '-' THEN 1 ELSE 0 END + CASE WHEN hoehn_yahr IS NULL OR hoehn_yahr = '-' THEN 1 ELSE 0 END) / (count(*) * 8.0) AS missing_share,
       sum(CASE WHEN age IS NOT NULL AND age <> '-' AND NOT coalesce((regexp_full_match(age, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(age) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN updrs_iii_total IS NOT NULL AND updrs_iii_total <> '-' AND NOT coalesce((regexp_full_match(updrs_iii_total, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(updrs_iii_total) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN disease_duration IS NOT NULL AND disease_duration <> '-' AND NOT coalesce((regexp_full_match(disease_duration, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(disease_duration) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN u_speech IS NOT NULL AND u_speech <> '-' AND NOT coalesce((regexp_full_match(u_speech, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(u_speech) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN u_facial_expression IS NOT NULL AND u_facial_expression <> '-' AND NOT coalesce((regexp_full_match(u_facial_expression, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(u_facial_expression) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN u_tremor_head IS NOT NULL AND u_tremor_head <> '-' AND NOT coalesce((regexp_full_match(u_tremor_head, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(u_tremor_head) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN levodopa_equiv IS NOT NULL AND levodopa_equiv <> '-' AND NOT coalesce((regexp_full_match(levodopa_equiv, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(levodopa_equiv) AS DOUBLE))), false) THEN 1 ELSE 0 END + CASE WHEN hoehn_yahr IS NOT NULL AND hoehn_yahr <> '-' AND NOT coalesce((regexp_full_match(hoehn_yahr, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(hoehn_yahr) AS DOUBLE))), false) THEN 1 ELSE 0 END) / (count(*) * 8.0) AS junk_share
FROM visit_records GROUP BY 1, 2
