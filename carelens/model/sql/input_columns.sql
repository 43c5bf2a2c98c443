COLUMNS(* EXCLUDE (
    as_of, patient_id, dob, gender, current_zip, insurance_status, historical_risk_category,
    label_homeless_risk_90d
))::DOUBLE
