WITH searches(query_text) AS (SELECT ${summary_search}), ${note_distances}, admissions AS (
    SELECT DISTINCT encounter_id, patient_id, admit_date
    FROM encounters WHERE service_line = 'Emergency' AND admit_date IS NOT NULL
)
SELECT a.encounter_id, a.patient_id, admit_date, count(note_id) AS earlier_notes,
       coalesce((list(note_id ORDER BY distance, note_id) FILTER (note_id IS NOT NULL))[:10], [])
           AS source_note_ids
FROM admissions a LEFT JOIN measured m ON m.patient_id = a.patient_id AND note_date < admit_date
GROUP BY a.encounter_id, a.patient_id, admit_date
