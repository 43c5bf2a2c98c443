WITH facts(table_name, id, patient_id, day, created_at) AS (
    SELECT 'encounters', encounter_id, patient_id, admit_date::DATE, created_at FROM encounters
    UNION ALL SELECT 'diagnoses', diagnosis_id, patient_id, diagnosis_date, created_at
        FROM diagnoses
    UNION ALL SELECT 'medications', medication_id, patient_id, prescription_date, created_at
              FROM medications
    UNION ALL SELECT 'labs_vitals', lab_id, patient_id, lab_date, created_at FROM labs_vitals
    UNION ALL SELECT 'social_flags', flag_id, patient_id, flag_date, created_at FROM social_flags
    UNION ALL SELECT 'clinical_notes', note_id, patient_id, note_date::DATE, created_at
              FROM clinical_notes
), counted AS (
    SELECT *, coalesce(created_at >= DATE '2024-05-31', false) AS late
    FROM facts WHERE day BETWEEN DATE '2023-05-31' AND DATE '2024-05-30'
), names(table_name) AS (
    VALUES ('encounters'), ('diagnoses'), ('medications'), ('labs_vitals'), ('social_flags'),
           ('clinical_notes')
)
SELECT table_name, count(id) AS window_rows, count(id) FILTER (late) AS late_rows,
       count(DISTINCT patient_id) FILTER (late) AS late_patients,
       count(id) - count(created_at) AS unstamped_rows,
       count(DISTINCT id) - count(DISTINCT id) FILTER (NOT late) AS missing_ids,
       max(created_at::DATE - day)::INT AS max_delay_days
FROM names LEFT JOIN counted USING (table_name)
GROUP BY table_name
