-- Accepted and quarantined requests per site and UTC day.
WITH req AS (SELECT DISTINCT ON (request_id) * FROM score_requests),
filled AS (
    SELECT request_id, site_code, requested_at, received_at,
           CASE WHEN age IS NULL OR isnan(age) THEN 30.0 ELSE age END AS age, CASE WHEN updrs_iii IS NULL OR isnan(updrs_iii) THEN 0.0 ELSE updrs_iii END AS updrs_iii,
           CASE WHEN disease_duration IS NULL OR isnan(disease_duration) THEN 0.0 ELSE disease_duration END AS disease_duration, CASE WHEN speech_score IS NULL OR isnan(speech_score) THEN 0.0 ELSE speech_score END AS speech_score,
           CASE WHEN facial_expression IS NULL OR isnan(facial_expression) THEN 0.0 ELSE facial_expression END AS facial_expression, CASE WHEN tremor_head IS NULL OR isnan(tremor_head) THEN 0.0 ELSE tremor_head END AS tremor_head,
           CASE WHEN levodopa_mg_day IS NULL OR isnan(levodopa_mg_day) THEN 0.0 ELSE levodopa_mg_day END AS levodopa_mg_day,
           CAST((age IS NULL OR isnan(age))::INT + (updrs_iii IS NULL OR isnan(updrs_iii))::INT
             + (disease_duration IS NULL OR isnan(disease_duration))::INT
             + (speech_score IS NULL OR isnan(speech_score))::INT
             + (facial_expression IS NULL OR isnan(facial_expression))::INT
             + (tremor_head IS NULL OR isnan(tremor_head))::INT
             + (levodopa_mg_day IS NULL OR isnan(levodopa_mg_day))::INT AS INTEGER) AS n_defaulted
    FROM req
)

, v AS (SELECT site_code, CAST(timezone('UTC', requested_at) AS DATE) AS request_date, len(list_filter([CASE WHEN age < 0 OR age > 120 OR age <> floor(age) THEN 'age' END, CASE WHEN updrs_iii < 0 OR updrs_iii > 200 THEN 'updrs_iii' END, CASE WHEN disease_duration < 0 OR disease_duration > 50 THEN 'disease_duration' END, CASE WHEN speech_score < 0 OR speech_score > 10 THEN 'speech_score' END, CASE WHEN facial_expression < 0 OR facial_expression > 10 THEN 'facial_expression' END, CASE WHEN tremor_head < 0 OR tremor_head > 10 THEN 'tremor_head' END, CASE WHEN levodopa_mg_day < 0 OR levodopa_mg_day > 2000 THEN 'levodopa_mg_day' END], lambda x: x IS NOT NULL)) = 0 AS ok
        FROM filled)
SELECT site_code, request_date, count(*) AS n_requests, count(*) FILTER (WHERE ok) AS n_accepted,
       count(*) FILTER (WHERE NOT ok) AS n_quarantined
FROM v GROUP BY site_code, request_date
