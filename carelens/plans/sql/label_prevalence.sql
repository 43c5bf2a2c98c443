WITH dates AS (
    SELECT last_day(range) AS as_of
    FROM range(DATE '2022-06-01', DATE '2024-09-01', INTERVAL 1 MONTH)
), seen AS (
    SELECT as_of, patient_id, bool_or(admit_date BETWEEN as_of AND as_of + 90) AS positive,
           bool_or(admit_date < as_of) AS came_before
    FROM dates, (SELECT * FROM (${outcome_visits}) SEMI JOIN patients USING (patient_id))
    GROUP BY ALL
)
SELECT as_of, n_samples, positives, positives / nullif(n_samples, 0) AS positive_rate,
       first_time_positives
FROM (SELECT count(*) AS n_samples FROM patients), (
    SELECT as_of, count(*) FILTER (positive) AS positives,
           count(*) FILTER (positive AND NOT came_before) AS first_time_positives
    FROM dates LEFT JOIN seen USING (as_of)
    GROUP BY as_of
)
