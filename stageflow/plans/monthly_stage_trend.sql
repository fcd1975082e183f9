-- Current records, staged share and mean floored rated stage per UTC visit month and cohort.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
cleaned AS (
    SELECT participant_code, visit_ts,
           COALESCE(CASE WHEN regexp_full_match(updrs_iii_total, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(updrs_iii_total) AS DOUBLE)) THEN TRY_CAST(trim(updrs_iii_total) AS DOUBLE) END, 0.0) AS updrs_iii,
           COALESCE(CASE WHEN regexp_full_match(hoehn_yahr, '\s*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(TRY_CAST(trim(hoehn_yahr) AS DOUBLE)) THEN TRY_CAST(trim(hoehn_yahr) AS DOUBLE) END, 0.0) AS hoehn_yahr
    FROM cur
)
SELECT strftime(timezone('UTC', visit_ts), '%Y-%m') AS visit_month,
       CASE WHEN NULLIF(upper(trim(participant_code)), '') IS NOT NULL
            THEN regexp_extract(NULLIF(upper(trim(participant_code)), ''), '^([^0-9]*)', 1) END AS cohort,
       count(*) AS n_records, avg(CASE WHEN hoehn_yahr > 0 THEN 1.0 ELSE 0.0 END) AS staged_share,
       avg(CASE WHEN updrs_iii > 50 THEN greatest(hoehn_yahr, 3.5) WHEN updrs_iii > 30 THEN greatest(hoehn_yahr, 2.5)
                ELSE hoehn_yahr END) AS mean_stage
FROM cleaned GROUP BY 1, 2
