WITH labelled AS (${labelled_patients}), diagnosed AS (
    SELECT DISTINCT patient_id, left(upper(trim(icd10_code, ' ')), 3) AS category
    FROM diagnoses
    WHERE diagnosis_date BETWEEN DATE '2023-05-31' AND DATE '2024-05-30'
)
SELECT category, count(*) AS patients, sum(label)::BIGINT AS positives, avg(label) AS outcome_rate,
       avg(label) / (SELECT nullif(avg(label), 0) FROM labelled) AS lift
FROM diagnosed JOIN labelled USING (patient_id)
WHERE category <> ''
GROUP BY category
