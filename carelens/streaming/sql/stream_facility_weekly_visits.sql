SELECT facility_name, (admit_date::DATE - range::INT)::TIMESTAMP AS window_start,
       (admit_date::DATE - range::INT + 7)::TIMESTAMP AS window_end,
       count(DISTINCT encounter_id) AS visits, count(DISTINCT patient_id) AS patients
FROM (${outcome_visits}), range(7)
WHERE admit_date IS NOT NULL
GROUP BY ALL
