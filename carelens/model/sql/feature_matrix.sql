WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', true))
SELECT * EXCLUDE (as_of) FROM (${matrix_rows})
