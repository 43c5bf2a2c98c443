WITH dates(as_of, point_in_time) AS (
    SELECT last_day(range), true FROM range(DATE '2023-09-01', DATE '2024-09-01', INTERVAL 1 MONTH)
)
SELECT * FROM (${training_rows})
