-- Per-site summary of delivered visit exports.
WITH d AS (
    SELECT site_code, record_id, exported_at, count(*) AS n, max(visit_ts) AS visit_ts FROM visit_records
    GROUP BY site_code, record_id, exported_at
), s AS (
    SELECT site_code, sum(n) AS n_rows, count(DISTINCT record_id) AS n_records, sum(n) - count(*) AS n_exact_repeats,
           count(*) FILTER (WHERE exported_at > visit_ts + INTERVAL 30 DAY) AS n_late
    FROM d GROUP BY site_code
), v AS (SELECT site_code, min(visit_ts) AS first_visit, max(visit_ts) AS last_visit FROM visit_records GROUP BY 1)
SELECT s.site_code, sites.site_name, CASE WHEN sites.site_code IS NULL THEN NULL ELSE sites.closed_on IS NOT NULL END
       AS closed, n_rows, n_records, n_exact_repeats, n_late, first_visit, last_visit
FROM s JOIN v ON s.site_code = v.site_code LEFT JOIN sites ON s.site_code = sites.site_code
