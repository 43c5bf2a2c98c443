WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', true)), wide AS (
    SELECT label_homeless_risk_90d AS label, if(isnan(${input_columns}), NULL, ${input_columns})
    FROM (${training_rows})
)
SELECT feature, label, count(*) AS patients, count(*) - count(value) AS missing,
       avg(value) AS mean_value, stddev_pop(value) AS stddev_value, min(value) AS min_value,
       median(value) AS median_value, max(value) AS max_value
FROM wide UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (label))))
GROUP BY ALL
