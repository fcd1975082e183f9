-- Text values that differ between a record's consecutive versions; copies of a version count once.
WITH versions AS (
    SELECT * EXCLUDE (source_file, visit_no, visit_ts, speech_reading, speech_monologue) FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id, exported_at ORDER BY source_file) = 1
),
cells AS (
    FROM versions UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (record_id, exported_at))))
),
steps AS (
    SELECT record_id, exported_at, field, lag(value) OVER w AS old_value, value AS new_value, row_number() OVER w AS version
    FROM cells WINDOW w AS (PARTITION BY record_id, field ORDER BY exported_at)
)
SELECT record_id, exported_at, field, old_value, new_value FROM steps
WHERE version > 1 AND old_value IS DISTINCT FROM new_value
