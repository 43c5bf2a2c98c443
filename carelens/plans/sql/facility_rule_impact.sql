WITH facilities AS (
    SELECT facility_name,
           facility_name IN (SELECT facility_name FROM config_homeless_facilities) AS is_listed
    FROM (SELECT facility_name FROM encounters
          UNION SELECT facility_name FROM config_homeless_facilities)
    WHERE facility_name IS NOT NULL
), visited AS (
    SELECT DISTINCT patient_id, facility_name, is_listed
    FROM encounters JOIN facilities USING (facility_name) SEMI JOIN patients USING (patient_id)
    WHERE admit_date BETWEEN TIMESTAMP '2024-05-31' AND TIMESTAMP '2024-08-29'
), judged AS (
    SELECT facility_name, patient_id, NOT EXISTS (
        SELECT 1 FROM visited o
        WHERE o.patient_id = v.patient_id AND o.is_listed AND o.facility_name <> v.facility_name
    ) AS flips
    FROM visited v
)
SELECT facility_name, is_listed, count(patient_id) AS window_patients,
       count(*) FILTER (flips) AS labels_flipped
FROM facilities LEFT JOIN judged USING (facility_name)
GROUP BY ALL
