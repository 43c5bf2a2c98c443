SELECT * FROM (${patient_features})
WHERE patient_id IN (
    SELECT patient_id FROM encounters
    WHERE service_line = 'Emergency'
      AND admit_date >= DATE '2024-05-01' AND admit_date < DATE '2024-05-31'
)
