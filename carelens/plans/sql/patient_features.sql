SELECT * EXCLUDE (historical_risk_score, historical_risk_category, label_homeless_risk_90d)
FROM (${training_data})
