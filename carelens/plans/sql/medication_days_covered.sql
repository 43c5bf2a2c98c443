WITH kept AS (
    SELECT * FROM medications
    QUALIFY row_number() OVER (
        PARTITION BY medication_id
        ORDER BY created_at DESC NULLS LAST, patient_id DESC, medication_name DESC NULLS LAST,
                 prescription_date DESC NULLS LAST, refill_date DESC NULLS LAST,
                 adherence_flag DESC NULLS LAST, status DESC NULLS LAST
    ) = 1
), covered AS (
    SELECT DISTINCT patient_id, lower(trim(medication_name, ' ')) AS medication, range::DATE AS day
    FROM kept JOIN range(DATE '2023-05-31', DATE '2024-05-31', INTERVAL 1 DAY)
        ON range >= prescription_date AND range < refill_date
    WHERE medication_name IS NOT NULL
), gaps AS (
    SELECT *, lead(day, 1, DATE '2024-05-31')
        OVER (PARTITION BY patient_id, medication ORDER BY day) - day - 1 AS gap
    FROM covered
)
SELECT patient_id, medication, min(day) AS first_day, count(*)::INT AS covered_days,
       count(*) / (DATE '2024-05-31' - min(day)) AS coverage, max(gap)::INT AS longest_gap_days
FROM gaps
GROUP BY ALL
