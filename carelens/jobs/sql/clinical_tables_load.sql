WITH counted(table_name, row_count, distinct_keys, null_cells) AS (
    SELECT 'patients', count(*), count(DISTINCT patient_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM patients
    UNION ALL
    SELECT 'encounters', count(*), count(DISTINCT encounter_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM encounters
    UNION ALL
    SELECT 'diagnoses', count(*), count(DISTINCT diagnosis_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM diagnoses
    UNION ALL
    SELECT 'medications', count(*), count(DISTINCT medication_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM medications
    UNION ALL
    SELECT 'labs_vitals', count(*), count(DISTINCT lab_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM labs_vitals
    UNION ALL
    SELECT 'social_flags', count(*), count(DISTINCT flag_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM social_flags
    UNION ALL
    SELECT 'clinical_notes', count(*), count(DISTINCT note_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM clinical_notes
    UNION ALL
    SELECT 'config_risk_zipcodes', count(*), count(DISTINCT zipcode),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM config_risk_zipcodes
    UNION ALL
    SELECT 'config_homeless_facilities', count(*), count(DISTINCT facility_name),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*)))))
               FROM config_homeless_facilities
    UNION ALL
    SELECT 'config_highrisk_service_lines', count(*), count(DISTINCT service_line),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*)))))
               FROM config_highrisk_service_lines
    UNION ALL
    SELECT 'config_highrisk_doc_types', count(*), count(DISTINCT doc_type),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM config_highrisk_doc_types
    UNION ALL
    SELECT 'patient_risk_scores', count(*), count(DISTINCT patient_id),
           list_sum(list_value(UNPACK(count(*) - count(COLUMNS(*))))) FROM patient_risk_scores
    UNION ALL
    SELECT 'rag_summaries', 0, 0, 0
)
SELECT * REPLACE (null_cells::BIGINT AS null_cells) FROM counted
