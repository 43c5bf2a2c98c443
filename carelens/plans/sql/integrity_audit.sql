WITH cells(table_name, column_name, value) AS (
    SELECT 'patients', 'patient_id', patient_id FROM patients
    UNION ALL SELECT 'encounters', 'encounter_id', encounter_id FROM encounters
    UNION ALL SELECT 'diagnoses', 'diagnosis_id', diagnosis_id FROM diagnoses
    UNION ALL SELECT 'medications', 'medication_id', medication_id FROM medications
    UNION ALL SELECT 'labs_vitals', 'lab_id', lab_id FROM labs_vitals
    UNION ALL SELECT 'social_flags', 'flag_id', flag_id FROM social_flags
    UNION ALL SELECT 'clinical_notes', 'note_id', note_id FROM clinical_notes
    UNION ALL SELECT 'config_risk_zipcodes', 'zipcode', zipcode FROM config_risk_zipcodes
    UNION ALL SELECT 'config_homeless_facilities', 'facility_name', facility_name
        FROM config_homeless_facilities
    UNION ALL SELECT 'config_highrisk_service_lines', 'service_line', service_line
        FROM config_highrisk_service_lines
    UNION ALL SELECT 'config_highrisk_doc_types', 'doc_type', doc_type
        FROM config_highrisk_doc_types
    UNION ALL SELECT 'patient_risk_scores', 'patient_id', patient_id FROM patient_risk_scores
    UNION ALL SELECT 'encounters', 'patient_id', patient_id FROM encounters
    UNION ALL SELECT 'diagnoses', 'encounter_id', encounter_id FROM diagnoses
    UNION ALL SELECT 'diagnoses', 'patient_id', patient_id FROM diagnoses
    UNION ALL SELECT 'medications', 'patient_id', patient_id FROM medications
    UNION ALL SELECT 'labs_vitals', 'patient_id', patient_id FROM labs_vitals
    UNION ALL SELECT 'social_flags', 'patient_id', patient_id FROM social_flags
    UNION ALL SELECT 'clinical_notes', 'patient_id', patient_id FROM clinical_notes
    UNION ALL SELECT 'labs_vitals', 'encounter_id', encounter_id FROM labs_vitals
    UNION ALL SELECT 'clinical_notes', 'encounter_id', encounter_id FROM clinical_notes
), declared(table_name, constraint_type, column_name) AS (
    VALUES
        ('patients', 'primary_key', 'patient_id'),
        ('encounters', 'primary_key', 'encounter_id'),
        ('diagnoses', 'primary_key', 'diagnosis_id'),
        ('medications', 'primary_key', 'medication_id'),
        ('labs_vitals', 'primary_key', 'lab_id'),
        ('social_flags', 'primary_key', 'flag_id'),
        ('clinical_notes', 'primary_key', 'note_id'),
        ('config_risk_zipcodes', 'primary_key', 'zipcode'),
        ('config_homeless_facilities', 'primary_key', 'facility_name'),
        ('config_highrisk_service_lines', 'primary_key', 'service_line'),
        ('config_highrisk_doc_types', 'primary_key', 'doc_type'),
        ('patient_risk_scores', 'primary_key', 'patient_id'),
        ('encounters', 'not_null', 'patient_id'),
        ('diagnoses', 'not_null', 'encounter_id'),
        ('diagnoses', 'not_null', 'patient_id'),
        ('medications', 'not_null', 'patient_id'),
        ('labs_vitals', 'not_null', 'patient_id'),
        ('social_flags', 'not_null', 'patient_id'),
        ('clinical_notes', 'not_null', 'patient_id'),
        ('encounters', 'foreign_key', 'patient_id'),
        ('diagnoses', 'foreign_key', 'patient_id'),
        ('medications', 'foreign_key', 'patient_id'),
        ('labs_vitals', 'foreign_key', 'patient_id'),
        ('social_flags', 'foreign_key', 'patient_id'),
        ('clinical_notes', 'foreign_key', 'patient_id'),
        ('patient_risk_scores', 'foreign_key', 'patient_id'),
        ('diagnoses', 'foreign_key', 'encounter_id'),
        ('labs_vitals', 'foreign_key', 'encounter_id'),
        ('clinical_notes', 'foreign_key', 'encounter_id')
), judged AS (
    SELECT *, true AS present,
           if(column_name = 'patient_id', value NOT IN (SELECT patient_id FROM patients),
              value NOT IN (SELECT encounter_id FROM encounters)) AS orphan
    FROM cells
)
SELECT table_name, constraint_type, column_name, count(present) AS checked_rows,
       CASE constraint_type
           WHEN 'primary_key' THEN count(present) - count(DISTINCT value)
           WHEN 'not_null' THEN count(present) - count(value)
           ELSE count(value) FILTER (orphan)
       END AS violations
FROM declared LEFT JOIN judged USING (table_name, column_name)
GROUP BY table_name, constraint_type, column_name
