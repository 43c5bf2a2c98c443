SELECT patient_id, model_version, risk_score, EXISTS (
    SELECT 1 FROM (${outcome_visits}) v
    WHERE v.patient_id = s.patient_id
      AND v.admit_date BETWEEN s.prediction_date::DATE AND s.prediction_date::DATE + 90
)::INT AS outcome
FROM patient_risk_scores s
WHERE prediction_date IS NOT NULL AND risk_score BETWEEN 0 AND 1
