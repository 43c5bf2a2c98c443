kept_notes AS MATERIALIZED (
    SELECT *,
           regexp_replace(strftime(note_date, '%Y-%m-%d %H:%M:%S.%f'), '\.0{6}$', '') AS date_text
    FROM clinical_notes
    QUALIFY row_number() OVER (
        PARTITION BY note_id
        ORDER BY created_at NULLS LAST, patient_id, encounter_id NULLS LAST, note_date NULLS LAST,
                 note_type NULLS LAST, author_role NULLS LAST, note_text NULLS LAST
    ) = 1
), note_slots(note_id, slot, weight) AS MATERIALIZED (
    WITH texts(id, text) AS (SELECT note_id, note_text FROM kept_notes)
    ${hashed_words}
), note_norms AS (
    SELECT note_id, sum(weight * weight) AS squared_norm FROM note_slots GROUP BY note_id
)
