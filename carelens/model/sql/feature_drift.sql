WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', true), (DATE '2024-11-30', true)),
tall AS (
    SELECT feature, patient_id, value, round(value, 9) AS compared,
           if(as_of = DATE '2024-05-31', 1, -1) AS side
    FROM (${matrix_rows})
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (as_of, patient_id, label_homeless_risk_90d))))
), measured AS (
    SELECT *, sum(side) OVER (PARTITION BY feature ORDER BY compared) AS gap,
           compared > min(compared) OVER (PARTITION BY feature, patient_id) AS changed
    FROM tall
)
SELECT feature, avg(value) FILTER (side = 1) AS training_mean,
       avg(value) FILTER (side = -1) AS current_mean,
       max(abs(gap)) / count(DISTINCT patient_id) AS ks_distance,
       count(*) FILTER (changed) AS changed_patients
FROM measured
GROUP BY feature
