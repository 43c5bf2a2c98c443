WITH searches(query_text) AS (VALUES ('eviction hearing over unpaid rent, needs shelter bed')),
${note_distances}
SELECT row_number() OVER (ORDER BY distance, note_id)::INT AS rank, note_id, note_text,
       struct_pack(patient_id, encounter_id, note_date := date_text, note_type := note_type,
                   author_role := author_role) AS metadata,
       distance
FROM measured
QUALIFY rank <= 5
