WITH stays AS (
    SELECT encounter_id, patient_id, admit_date, greatest(admit_date, discharge_date) AS ends
    FROM (${current_encounters}) WHERE admit_date IS NOT NULL
), openings AS (
    SELECT DISTINCT patient_id, admit_date AS episode_start
    FROM stays s
    WHERE NOT EXISTS (
        SELECT 1 FROM stays o
        WHERE o.patient_id = s.patient_id AND o.admit_date < s.admit_date AND o.ends >= s.admit_date
    )
)
SELECT s.patient_id, episode_start, max(ends) AS episode_end, count(*) AS encounters,
       (max(ends)::DATE - episode_start::DATE)::INT AS los_days
FROM stays s ASOF JOIN openings o ON s.patient_id = o.patient_id AND admit_date >= episode_start
GROUP BY s.patient_id, episode_start
