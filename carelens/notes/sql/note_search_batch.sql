WITH searches(query_text) AS (
    SELECT DISTINCT diagnosis_description FROM diagnoses WHERE diagnosis_description IS NOT NULL
), ${note_distances}
SELECT query_text,
       row_number() OVER (PARTITION BY query_text ORDER BY distance, note_id)::INT AS rank,
       note_id, patient_id, distance
FROM measured
QUALIFY rank <= 5
