WITH searches(query_text) AS (VALUES ('unstable housing, eviction or homelessness')),
${note_distances}
SELECT patient_id,
       row_number() OVER (PARTITION BY patient_id ORDER BY distance, note_id)::INT AS rank,
       note_id, note_type, note_date, distance
FROM measured
QUALIFY rank <= 5
