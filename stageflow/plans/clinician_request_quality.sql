-- Distinct requests and range violations per clinician and week (Monday of the UTC request date).
WITH req AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
filled AS (
    SELECT clinician_ref, CAST(timezone('UTC', requested_at) AS DATE) AS day,
           CASE WHEN age IS NULL OR isnan(age) THEN 30.0 ELSE age END AS age,
           CASE WHEN updrs_iii IS NULL OR isnan(updrs_iii) THEN 0.0 ELSE updrs_iii END AS updrs_iii,
           CASE WHEN disease_duration IS NULL OR isnan(disease_duration) THEN 0.0 ELSE disease_duration END AS disease_duration,
           CASE WHEN speech_score IS NULL OR isnan(speech_score) THEN 0.0 ELSE speech_score END AS speech_score,
           CASE WHEN facial_expression IS NULL OR isnan(facial_expression) THEN 0.0 ELSE facial_expression END AS facial_expression,
           CASE WHEN tremor_head IS NULL OR isnan(tremor_head) THEN 0.0 ELSE tremor_head END AS tremor_head,
           CASE WHEN levodopa_mg_day IS NULL OR isnan(levodopa_mg_day) THEN 0.0 ELSE levodopa_mg_day END AS levodopa_mg_day
    FROM req
),
v AS (SELECT clinician_ref, day - CAST(isodow(day) - 1 AS INTEGER) AS week_start, (age < 0 OR age > 120 OR age <> floor(age) OR updrs_iii < 0 OR updrs_iii > 200 OR disease_duration < 0 OR disease_duration > 50 OR speech_score < 0 OR speech_score > 10 OR facial_expression < 0 OR facial_expression > 10 OR tremor_head < 0 OR tremor_head > 10 OR levodopa_mg_day < 0 OR levodopa_mg_day > 2000) AS bad FROM filled)
SELECT clinician_ref, week_start, count(*) AS n_requests, count(*) FILTER (WHERE bad) AS n_quarantined,
       count(*) FILTER (WHERE bad) / count(*) AS quarantined_share
FROM v GROUP BY clinician_ref, week_start
