WITH scored AS (
    SELECT current_zip, insurance_status, risk_score,
           if(risk_score IS NULL, 'UNSCORED', ${risk_category}) AS risk_category
    FROM patients LEFT JOIN (
        SELECT patient_id, risk_score FROM patient_risk_scores WHERE risk_score BETWEEN 0 AND 1
    ) USING (patient_id)
)
SELECT coalesce(nullif(concat_ws(',',
           if(grouping(risk_category) = 0, 'risk_category', NULL),
           if(grouping(current_zip) = 0, 'current_zip', NULL),
           if(grouping(insurance_status) = 0, 'insurance_status', NULL)), ''), 'all') AS grouped_by,
       risk_category, current_zip, insurance_status,
       count(*) AS patients, avg(risk_score) AS mean_score
FROM scored
GROUP BY CUBE (risk_category, current_zip, insurance_status)
HAVING count(*) > 0
