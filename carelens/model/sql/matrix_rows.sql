-- Needs dates(as_of, point_in_time).
SELECT as_of, patient_id, if(NOT isnan(${input_columns}), ${input_columns}, 0),
       label_homeless_risk_90d
FROM (${training_rows})
