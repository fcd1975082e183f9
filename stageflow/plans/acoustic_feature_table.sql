-- The 24 acoustic measures of current records as columns.
WITH cur AS (
    SELECT * FROM visit_records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY exported_at DESC) = 1
)
SELECT record_id, speech_reading[1] AS r01, speech_reading[2] AS r02, speech_reading[3] AS r03, speech_reading[4] AS r04, speech_reading[5] AS r05, speech_reading[6] AS r06, speech_reading[7] AS r07, speech_reading[8] AS r08, speech_reading[9] AS r09, speech_reading[10] AS r10, speech_reading[11] AS r11, speech_reading[12] AS r12, speech_monologue[1] AS m01, speech_monologue[2] AS m02, speech_monologue[3] AS m03, speech_monologue[4] AS m04, speech_monologue[5] AS m05, speech_monologue[6] AS m06, speech_monologue[7] AS m07, speech_monologue[8] AS m08, speech_monologue[9] AS m09, speech_monologue[10] AS m10, speech_monologue[11] AS m11, speech_monologue[12] AS m12
FROM cur WHERE len(speech_reading) = 12 AND len(speech_monologue) = 12
