WITH facts(table_name, fact_id, encounter_id, patient_id) AS (
    SELECT 'diagnoses', diagnosis_id, encounter_id, patient_id FROM diagnoses
    UNION SELECT 'labs_vitals', lab_id, encounter_id, patient_id FROM labs_vitals
    UNION SELECT 'clinical_notes', note_id, encounter_id, patient_id FROM clinical_notes
)
SELECT table_name, fact_id, encounter_id, f.patient_id, min(e.patient_id) AS encounter_patient_id
FROM facts f JOIN encounters e USING (encounter_id)
GROUP BY table_name, fact_id, encounter_id, f.patient_id
HAVING bool_and(e.patient_id <> f.patient_id)
