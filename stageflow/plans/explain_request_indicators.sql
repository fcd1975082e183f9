-- Indicator codes per request after defaults.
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

SELECT request_id, CASE WHEN len(list_filter([CASE WHEN updrs_iii > 30 THEN 'motor' END, CASE WHEN tremor_head > 2 THEN 'tremor' END, CASE WHEN facial_expression > 2 THEN 'facial' END, CASE WHEN speech_score > 2 THEN 'speech' END, CASE WHEN disease_duration > 5 THEN 'duration' END, CASE WHEN levodopa_mg_day > 500 THEN 'medication' END], lambda x: x IS NOT NULL)) = 0 THEN ['all_low'] ELSE list_filter([CASE WHEN updrs_iii > 30 THEN 'motor' END, CASE WHEN tremor_head > 2 THEN 'tremor' END, CASE WHEN facial_expression > 2 THEN 'facial' END, CASE WHEN speech_score > 2 THEN 'speech' END, CASE WHEN disease_duration > 5 THEN 'duration' END, CASE WHEN levodopa_mg_day > 500 THEN 'medication' END], lambda x: x IS NOT NULL) END AS reasons, CAST(len(list_filter([CASE WHEN updrs_iii > 30 THEN 'motor' END, CASE WHEN tremor_head > 2 THEN 'tremor' END, CASE WHEN facial_expression > 2 THEN 'facial' END, CASE WHEN speech_score > 2 THEN 'speech' END, CASE WHEN disease_duration > 5 THEN 'duration' END, CASE WHEN levodopa_mg_day > 500 THEN 'medication' END], lambda x: x IS NOT NULL)) AS INTEGER) AS n_reasons FROM filled
