WITH kept AS (
    SELECT * FROM labs_vitals
    QUALIFY row_number() OVER (
        PARTITION BY lab_id
        ORDER BY created_at DESC NULLS LAST, patient_id DESC, encounter_id DESC NULLS LAST,
                 lab_type DESC NULLS LAST, lab_value DESC NULLS LAST, lab_unit DESC NULLS LAST,
                 lab_date DESC NULLS LAST, is_abnormal DESC NULLS LAST
    ) = 1
), ranked AS (
    SELECT *, row_number()
        OVER (PARTITION BY patient_id, lab_type ORDER BY lab_date DESC, lab_id DESC) AS age
    FROM kept WHERE lab_type IS NOT NULL AND lab_date < DATE '2024-05-31'
)
SELECT patient_id, lab_type, count(*) AS results, max(lab_date) AS latest_date,
       max(lab_value) FILTER (age = 1) AS latest_value,
       max(lab_unit) FILTER (age = 1) AS latest_unit,
       max(lab_value) FILTER (age = 2) AS previous_value,
       max(lab_unit) FILTER (age = 2) AS previous_unit,
       coalesce(min(age) FILTER (is_abnormal IS NOT TRUE) - 1, count(*)) AS abnormal_streak
FROM ranked
GROUP BY ALL
