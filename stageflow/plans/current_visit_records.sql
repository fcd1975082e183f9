-- Current version of each visit record with delivery and version counts.
SELECT record_id, max(exported_at) AS exported_at,
       arg_max(participant_code, exported_at) AS participant_code, arg_max(site_code, exported_at) AS site_code,
       arg_max(visit_no, exported_at) AS visit_no, arg_max(hoehn_yahr, exported_at) AS hoehn_yahr,
       arg_max(updrs_iii_total, exported_at) AS updrs_iii_total,
       count(*) AS n_deliveries, count(DISTINCT exported_at) AS n_versions
FROM visit_records GROUP BY record_id
