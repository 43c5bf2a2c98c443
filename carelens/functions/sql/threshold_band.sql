if(risk_score < 0.3::DOUBLE, 'LOW_RISK', if(risk_score < 0.7::DOUBLE, 'MED_RISK', 'HIGH_RISK'))
