-- Participants enrolled, seen and staged, per site and month of enrolment.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
),
seen AS (
    SELECT NULLIF(upper(trim(participant_code)), '') AS code,
           max(CASE WHEN regexp_full_match(trim(hoehn_yahr), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                    THEN TRY_CAST(trim(hoehn_yahr) AS DOUBLE) ELSE 0 END) > 0 AS staged
    FROM cur GROUP BY 1
)
SELECT p.site_code, CAST(date_trunc('month', p.enrolled_at) AS DATE) AS enrolment_month, count(*) AS n_enrolled,
       count(s.code) AS n_visited, count(*) FILTER (WHERE s.staged) AS n_staged
FROM participants p LEFT JOIN seen s ON NULLIF(upper(trim(p.participant_code)), '') = s.code
GROUP BY 1, 2
