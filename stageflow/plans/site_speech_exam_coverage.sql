-- Current records and complete speech exams (both tasks, 12 finite measures each) per site and cohort.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
c AS (
    SELECT site_code,
           CASE WHEN NULLIF(upper(trim(participant_code)), '') IS NOT NULL
                THEN regexp_extract(NULLIF(upper(trim(participant_code)), ''), '^([^0-9]*)', 1) END AS cohort,
           coalesce(len(speech_reading) = 12 AND len(speech_monologue) = 12
                    AND len(list_filter(speech_reading, lambda x: x IS NULL OR isnan(x))) = 0
                    AND len(list_filter(speech_monologue, lambda x: x IS NULL OR isnan(x))) = 0, false) AS full_exam
    FROM cur
)
SELECT site_code, cohort, count(*) AS n_records, count(*) FILTER (WHERE full_exam) AS n_complete,
       count(*) FILTER (WHERE full_exam) / count(*) AS complete_share
FROM c GROUP BY site_code, cohort
