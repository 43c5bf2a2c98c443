WITH kept AS (
    SELECT *, admit_date::DATE AS day,
           service_line IN (SELECT service_line FROM config_highrisk_service_lines) AS risky,
           facility_name IN (SELECT facility_name FROM config_homeless_facilities) AS listed
    FROM (${current_encounters}) WHERE admit_date IS NOT NULL
)
SELECT e.encounter_id, e.patient_id, e.admit_date,
       count(*) FILTER (h.day >= e.day - INTERVAL 12 MONTH) AS encounters_12mo,
       count(*) FILTER (h.day >= e.day - INTERVAL 6 MONTH) AS encounters_6mo,
       count(*) FILTER (h.day >= e.day - INTERVAL 3 MONTH) AS encounters_3mo,
       count(*) FILTER (h.day >= e.day - INTERVAL 12 MONTH AND h.service_line = 'Emergency')
           AS ed_visits_12mo,
       count(*) FILTER (h.day >= e.day - INTERVAL 12 MONTH AND h.risky) AS highrisk_visits_12mo,
       count(*) FILTER (h.day >= e.day - INTERVAL 12 MONTH AND h.listed)
           AS homeless_facility_visits_12mo,
       min(e.day - h.day)::INT AS days_since_last_encounter
FROM kept e LEFT JOIN kept h ON h.patient_id = e.patient_id AND h.admit_date < e.admit_date
GROUP BY ALL
