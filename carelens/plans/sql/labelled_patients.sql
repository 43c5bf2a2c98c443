SELECT *, (patient_id IN (
    SELECT patient_id FROM (${outcome_visits})
    WHERE admit_date BETWEEN TIMESTAMP '2024-05-31' AND TIMESTAMP '2024-08-29'
))::INT AS label
FROM patients
