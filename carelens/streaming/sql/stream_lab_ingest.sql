SELECT date_trunc('month', lab_date)::DATE AS lab_month, count(*) AS stored_rows,
       count(DISTINCT lab_id) AS lab_ids, count(DISTINCT patient_id) AS patients,
       count(*) FILTER (is_abnormal) AS abnormal_rows
FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM labs_vitals)
GROUP BY ALL
