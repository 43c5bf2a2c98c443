WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', true), (DATE '2024-08-31', true)),
inputs AS (SELECT * EXCLUDE (label_homeless_risk_90d) FROM (${matrix_rows}))
SELECT patient_id, as_of,
       (COLUMNS(* EXCLUDE (patient_id, as_of))
        - avg(COLUMNS(* EXCLUDE (patient_id, as_of))) FILTER (as_of = DATE '2024-05-31') OVER ())
       / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (patient_id, as_of)))
                         FILTER (as_of = DATE '2024-05-31') OVER (), 0), 1)
FROM inputs
