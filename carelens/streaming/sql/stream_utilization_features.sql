-- Everyone in the feed counts, registered or not.
WITH patients AS (
    SELECT DISTINCT patient_id, NULL::DATE AS dob, NULL AS gender, NULL::VARCHAR AS current_zip,
           NULL AS insurance_status
    FROM encounters
)
SELECT patient_id, encounters_12mo, encounters_6mo, encounters_3mo, ed_visits_12mo,
       highrisk_visits_12mo, homeless_facility_visits_12mo, avg_los_days_12mo,
       days_since_last_encounter
FROM (${training_data})
