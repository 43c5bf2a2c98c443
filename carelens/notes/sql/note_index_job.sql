WITH ${indexed_notes}, vectors AS (
    SELECT note_id, list(coalesce(weight, 0)::FLOAT ORDER BY slot) AS embedding
    FROM (SELECT note_id, range AS slot FROM kept_notes, range(384))
    LEFT JOIN note_slots USING (note_id, slot)
    GROUP BY note_id
)
SELECT note_id, embedding, note_text, patient_id, encounter_id, date_text AS note_date, note_type,
       author_role
FROM kept_notes JOIN vectors USING (note_id)
