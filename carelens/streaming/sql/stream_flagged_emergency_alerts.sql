SELECT encounter_id, patient_id, admit_date, count(DISTINCT flag_id) AS matched_flags,
       max(flag_date) AS latest_flag_date
FROM encounters JOIN social_flags USING (patient_id)
WHERE service_line = 'Emergency' AND is_active
  AND flag_type IN ('homelessness', 'housing_unstable')
  AND flag_date BETWEEN admit_date::DATE - 90 AND admit_date::DATE
GROUP BY ALL
