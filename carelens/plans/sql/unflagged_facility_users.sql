WITH flags AS (SELECT * FROM social_flags WHERE flag_type = 'homelessness')
SELECT patient_id, count(DISTINCT encounter_id) AS visits,
       count(DISTINCT facility_name) AS facilities,
       min(admit_date) AS first_visit, max(admit_date) AS last_visit,
       patient_id IN (SELECT patient_id FROM flags) AS has_inactive_flag
FROM (${outcome_visits}) SEMI JOIN patients USING (patient_id)
WHERE admit_date >= DATE '2023-11-30' AND admit_date < DATE '2024-11-30'
  AND patient_id NOT IN (SELECT patient_id FROM flags WHERE is_active)
GROUP BY patient_id
