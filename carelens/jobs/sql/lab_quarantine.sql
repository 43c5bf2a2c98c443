SELECT * EXCLUDE (copies),
       CASE WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'unknown_patient'
            WHEN encounter_id IS NOT NULL
                 AND encounter_id NOT IN (SELECT encounter_id FROM encounters)
                THEN 'unknown_encounter'
            WHEN count(*) OVER (PARTITION BY lab_id) > 1 THEN 'conflicting_key'
       END AS reason,
       copies
FROM (SELECT *, count(*) AS copies FROM labs_vitals GROUP BY ALL)
QUALIFY reason IS NOT NULL
