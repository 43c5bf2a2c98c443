WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', false))
SELECT * EXCLUDE (as_of) FROM (${training_rows})
