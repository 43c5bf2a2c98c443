-- Needs dates(as_of, point_in_time). Gives as_of and the 29 training columns.
WITH calendar AS (
    SELECT as_of, NOT point_in_time AS sees_all, as_of - INTERVAL 12 MONTH AS year_ago FROM dates
), visits AS (
    SELECT as_of, patient_id,
           count(DISTINCT encounter_id) FILTER (admit_date >= year_ago) AS in_year,
           count(DISTINCT encounter_id) FILTER (admit_date >= as_of - INTERVAL 6 MONTH) AS in_half,
           count(DISTINCT encounter_id) FILTER (admit_date >= as_of - INTERVAL 3 MONTH)
               AS in_quarter,
           count(DISTINCT encounter_id) FILTER (admit_date >= year_ago
               AND service_line = 'Emergency')
               AS emergency,
           count(DISTINCT encounter_id) FILTER (admit_date >= year_ago AND service_line IN
               (SELECT service_line FROM config_highrisk_service_lines)) AS risky,
           count(DISTINCT encounter_id) FILTER (admit_date >= year_ago AND facility_name IN
               (SELECT facility_name FROM config_homeless_facilities)) AS homeless,
           avg(discharge_date::DATE - admit_date::DATE)
               FILTER (admit_date >= year_ago AND (sees_all OR discharge_date < as_of)) AS stay,
           as_of - max(admit_date)::DATE AS recency
    FROM calendar, encounters WHERE sees_all OR admit_date < as_of GROUP BY as_of, patient_id
), needs AS (
    SELECT as_of, patient_id, list(DISTINCT flag_type) AS kinds, avg(severity_score) AS severity
    FROM calendar, social_flags WHERE is_active AND (sees_all OR flag_date < as_of) GROUP BY ALL
), codes AS (
    SELECT as_of, patient_id, count(DISTINCT icd10_code) AS codes
    FROM calendar, diagnoses
    WHERE diagnosis_date >= year_ago AND (sees_all OR diagnosis_date < as_of) GROUP BY ALL
), drugs AS (
    SELECT as_of, patient_id, avg(adherence_flag::INT) AS adherence,
           count(DISTINCT medication_id) AS drugs
    FROM calendar, medications
    WHERE status = 'active' AND (sees_all OR prescription_date < as_of) GROUP BY ALL
), labs AS (
    SELECT as_of, patient_id, count(*) AS abnormal
    FROM calendar, labs_vitals
    WHERE is_abnormal AND lab_date >= year_ago AND (sees_all OR lab_date < as_of) GROUP BY ALL
), notes AS (
    SELECT as_of, patient_id, count(DISTINCT note_id) AS notes,
           count(DISTINCT note_id) FILTER (note_type IN
               (SELECT doc_type FROM config_highrisk_doc_types)) AS risky_notes
    FROM calendar, clinical_notes
    WHERE note_date >= year_ago AND (sees_all OR note_date < as_of) GROUP BY ALL
), earlier AS (
    SELECT as_of, patient_id, risk_score, risk_category
    FROM calendar, patient_risk_scores WHERE sees_all OR prediction_date < as_of
), positives AS (
    SELECT DISTINCT as_of, patient_id, 1 AS positive
    FROM calendar, (${outcome_visits}) WHERE admit_date BETWEEN as_of AND as_of + 90
), zips AS (
    SELECT zipcode AS current_zip, 1 AS listed, max(risk_weight) AS weight
    FROM config_risk_zipcodes GROUP BY zipcode
)
SELECT as_of, patient_id, dob, (year(as_of) - year(dob))::INT AS age,
       gender, current_zip, insurance_status,
       coalesce(listed, 0) AS is_high_risk_zip,
       coalesce(weight, 0) AS zip_risk_weight,
       coalesce(in_year, 0) AS encounters_12mo,
       coalesce(in_half, 0) AS encounters_6mo,
       coalesce(in_quarter, 0) AS encounters_3mo,
       coalesce(emergency, 0) AS ed_visits_12mo,
       coalesce(risky, 0) AS highrisk_visits_12mo,
       coalesce(homeless, 0) AS homeless_facility_visits_12mo,
       stay AS avg_los_days_12mo,
       recency::INT AS days_since_last_encounter,
       if(list_contains(kinds, 'homelessness'), 1, 0) AS has_homelessness_flag,
       if(list_contains(kinds, 'food_insecurity'), 1, 0) AS has_food_insecurity_flag,
       if(list_contains(kinds, 'housing_unstable'), 1, 0) AS has_housing_unstable_flag,
       severity AS avg_sdoh_severity,
       coalesce(codes.codes, 0) AS unique_diagnoses_count,
       adherence AS medication_adherence_rate,
       coalesce(drugs.drugs, 0) AS active_medications_count,
       coalesce(abnormal, 0) AS abnormal_labs_count_12mo,
       coalesce(notes.notes, 0) AS clinical_notes_count_12mo,
       coalesce(risky_notes, 0) AS highrisk_notes_count_12mo,
       risk_score AS historical_risk_score,
       risk_category AS historical_risk_category,
       coalesce(positive, 0) AS label_homeless_risk_90d
FROM (SELECT * FROM calendar, patients)
LEFT JOIN zips USING (current_zip)
LEFT JOIN visits USING (as_of, patient_id)
LEFT JOIN needs USING (as_of, patient_id)
LEFT JOIN codes USING (as_of, patient_id)
LEFT JOIN drugs USING (as_of, patient_id)
LEFT JOIN labs USING (as_of, patient_id)
LEFT JOIN notes USING (as_of, patient_id)
LEFT JOIN earlier USING (as_of, patient_id)
LEFT JOIN positives USING (as_of, patient_id)
