WITH rules(rule_table, rule_key) AS (
    SELECT 'config_risk_zipcodes', zipcode FROM config_risk_zipcodes
    UNION ALL SELECT 'config_homeless_facilities', facility_name FROM config_homeless_facilities
    UNION ALL SELECT 'config_highrisk_service_lines', service_line
        FROM config_highrisk_service_lines
    UNION ALL SELECT 'config_highrisk_doc_types', doc_type FROM config_highrisk_doc_types
), compared(compared_with, value, patient_id) AS (
    SELECT 'config_risk_zipcodes', current_zip, patient_id FROM patients
    UNION ALL SELECT 'config_homeless_facilities', facility_name, patient_id FROM encounters
    UNION ALL SELECT 'config_highrisk_service_lines', service_line, patient_id FROM encounters
    UNION ALL SELECT 'config_highrisk_doc_types', note_type, patient_id FROM clinical_notes
)
SELECT rule_table, rule_key, rule_rows,
       count(*) FILTER (value = rule_key) AS matched_rows,
       count(DISTINCT patient_id) FILTER (value = rule_key) AS matched_patients,
       count(*) FILTER (value <> rule_key) AS near_miss_rows
FROM (SELECT *, count(*) AS rule_rows FROM rules GROUP BY ALL)
LEFT JOIN compared ON compared_with = rule_table
    AND lower(trim(value, ' ')) = lower(trim(rule_key, ' '))
GROUP BY ALL
