WITH last_seen AS (
    SELECT DISTINCT ON (patient_id) patient_id, facility_name, admit_date AS last_admit
    FROM encounters
    WHERE admit_date < DATE '2024-08-31' AND facility_name IS NOT NULL
    ORDER BY patient_id, admit_date DESC, facility_name
), needs AS (
    SELECT patient_id, list_sort(list(DISTINCT flag_type)) AS kinds
    FROM social_flags WHERE is_active AND flag_type IS NOT NULL GROUP BY patient_id
)
SELECT patient_id, facility_name,
       row_number() OVER (PARTITION BY facility_name ORDER BY risk_score DESC, patient_id)::INT
           AS rank,
       risk_score, last_admit, coalesce(kinds, []) AS active_flag_types
FROM patients JOIN patient_risk_scores USING (patient_id)
LEFT JOIN last_seen USING (patient_id)
LEFT JOIN needs USING (patient_id)
WHERE risk_score > 0.7::DOUBLE AND risk_score <= 1
