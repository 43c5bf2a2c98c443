SELECT patient_id, label AS label_homeless_risk_90d,
       count(*) OVER (PARTITION BY label) AS class_size,
       count(*) OVER () / (class_size * count(DISTINCT label) OVER ()) AS weight
FROM (${labelled_patients})
