SELECT s.patient_id, risk_score, (count(encounter_id) > 0)::INT AS label_homeless_risk_90d,
       count(DISTINCT encounter_id) AS outcome_visits, min(admit_date) AS first_outcome_at
FROM patient_risk_scores s LEFT JOIN (${outcome_visits}) v
    ON v.patient_id = s.patient_id
   AND admit_date BETWEEN prediction_date::DATE AND prediction_date::DATE + 90
WHERE prediction_date IS NOT NULL
GROUP BY s.patient_id, risk_score
