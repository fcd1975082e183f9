-- Each distinct delivery once.
SELECT DISTINCT ON (record_id, exported_at) record_id, exported_at, participant_code, site_code, hoehn_yahr,
       updrs_iii_total
FROM visit_records
