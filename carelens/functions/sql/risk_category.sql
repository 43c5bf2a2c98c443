CASE WHEN risk_score <= 0.3::DOUBLE THEN 'LOW_RISK'
     WHEN risk_score <= 0.7::DOUBLE THEN 'MED_RISK'
     ELSE 'HIGH_RISK' END
