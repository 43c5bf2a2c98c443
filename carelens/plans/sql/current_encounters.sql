SELECT * FROM encounters
QUALIFY row_number() OVER (
    PARTITION BY encounter_id
    ORDER BY created_at DESC NULLS LAST, patient_id DESC, admit_date DESC NULLS LAST,
             discharge_date DESC NULLS LAST, facility_name DESC NULLS LAST,
             service_line DESC NULLS LAST, provider_id DESC NULLS LAST,
             discharge_disposition DESC NULLS LAST
) = 1
