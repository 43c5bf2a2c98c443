SELECT *, true_count * multiplier AS inflated_count
FROM (
    SELECT patient_id,
           (SELECT count(*) FROM labs_vitals f WHERE f.patient_id = p.patient_id
                AND is_abnormal AND lab_date >= DATE '2023-05-31') AS true_count,
           1::DOUBLE
           * (SELECT greatest(count(*), 1) FROM encounters f WHERE f.patient_id = p.patient_id)
           * (SELECT greatest(count(*), 1) FROM social_flags f WHERE f.patient_id = p.patient_id)
           * (SELECT greatest(count(*), 1) FROM diagnoses f WHERE f.patient_id = p.patient_id
                  AND diagnosis_date >= DATE '2023-05-31')
           * (SELECT greatest(count(*), 1) FROM medications f WHERE f.patient_id = p.patient_id)
           * (SELECT greatest(count(*), 1) FROM clinical_notes f WHERE f.patient_id = p.patient_id
                  AND note_date >= DATE '2023-05-31') AS multiplier
    FROM patients p
)
