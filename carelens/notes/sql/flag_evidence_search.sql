WITH requests AS (
    SELECT DISTINCT patient_id, flag_type AS query_text
    FROM social_flags WHERE is_active AND flag_type IS NOT NULL
), searches AS (SELECT DISTINCT query_text FROM requests), ${note_distances}
SELECT patient_id, query_text AS flag_type,
       row_number() OVER (PARTITION BY patient_id, query_text ORDER BY distance, note_id)::INT
           AS rank,
       note_id, distance
FROM measured JOIN requests USING (patient_id, query_text)
QUALIFY rank <= 5
