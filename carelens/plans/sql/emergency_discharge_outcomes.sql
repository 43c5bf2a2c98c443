WITH kept AS (${current_encounters}), followed AS (
    SELECT d.encounter_id, d.facility_name, d.discharge_disposition,
           bool_or(f.service_line = 'Emergency'
                   AND f.admit_date <= d.discharge_date + INTERVAL 30 DAY) AS returned,
           bool_or(f.facility_name IN (SELECT facility_name FROM config_homeless_facilities)
                   AND f.admit_date <= d.discharge_date + INTERVAL 90 DAY) AS homeless
    FROM kept d LEFT JOIN kept f ON f.patient_id = d.patient_id AND f.admit_date > d.discharge_date
    WHERE d.service_line = 'Emergency' AND d.discharge_date >= d.admit_date
    GROUP BY d.encounter_id, d.facility_name, d.discharge_disposition
)
SELECT facility_name, discharge_disposition, count(*) AS discharges,
       count(*) FILTER (returned) AS returned_30d,
       count(*) FILTER (homeless) AS homeless_facility_90d
FROM followed
GROUP BY ALL
