-- Reading-task acoustic measures per cohort.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
c AS (SELECT CASE WHEN NULLIF(upper(trim(participant_code)), '') IS NOT NULL THEN regexp_extract(NULLIF(upper(trim(participant_code)), ''), '^([^0-9]*)', 1) END AS cohort, speech_reading FROM cur WHERE speech_reading IS NOT NULL),
e AS (SELECT cohort, pos, speech_reading[pos] AS v FROM c, range(1, 13) t(pos))
SELECT cohort, CAST(pos AS INTEGER) AS position, count(v) FILTER (WHERE NOT isnan(v)) AS n,
       avg(v) FILTER (WHERE NOT isnan(v)) AS mean, min(v) FILTER (WHERE NOT isnan(v)) AS min,
       max(v) FILTER (WHERE NOT isnan(v)) AS max
FROM e GROUP BY cohort, pos
