WITH visits AS (
    SELECT * FROM encounters WHERE admit_date::DATE BETWEEN DATE '2023-05-31' AND DATE '2024-05-30'
), note_weights AS (
    SELECT patient_id, note_id, max(risk_weight) AS weight
    FROM clinical_notes JOIN config_highrisk_doc_types
        ON note_type = doc_type AND coalesce(effective_date <= note_date::DATE, true)
    WHERE note_date::DATE BETWEEN DATE '2023-05-31' AND DATE '2024-05-30'
    GROUP BY ALL
)
SELECT patient_id,
       (SELECT coalesce(max(risk_weight), 0) FROM config_risk_zipcodes
        WHERE zipcode = current_zip AND coalesce(effective_date <= DATE '2024-05-31', true)
       ) AS zip_risk_weight,
       (SELECT count(DISTINCT encounter_id)
        FROM visits v JOIN config_highrisk_service_lines USING (service_line)
        WHERE v.patient_id = p.patient_id AND risk_flag
          AND coalesce(effective_date <= admit_date::DATE, true)
       ) AS highrisk_visits_12mo,
       (SELECT count(DISTINCT encounter_id)
        FROM visits v JOIN config_homeless_facilities USING (facility_name)
        WHERE v.patient_id = p.patient_id AND is_shelter
          AND coalesce(effective_date <= admit_date::DATE, true)
       ) AS shelter_visits_12mo,
       (SELECT coalesce(sum(weight), 0) FROM note_weights n WHERE n.patient_id = p.patient_id
       ) AS note_risk_weight_12mo
FROM patients p
