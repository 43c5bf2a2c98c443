SELECT patient_id, risk_score, ${threshold_band} AS threshold_band,
       if(risk_score > 0 AND risk_score <= 1, ${risk_category}, NULL) AS interval_band,
       coalesce(threshold_band = interval_band, false) AS rules_agree
FROM patient_risk_scores
