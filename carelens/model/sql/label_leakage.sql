WITH both_views AS (
    (WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', false))
     SELECT false AS honest, * EXCLUDE (as_of, patient_id) FROM (${matrix_rows}))
    UNION ALL
    (WITH dates(as_of, point_in_time) AS (VALUES (DATE '2024-05-31', true))
     SELECT true AS honest, * EXCLUDE (as_of, patient_id) FROM (${matrix_rows}))
), ranked AS (
    SELECT feature, honest, label_homeless_risk_90d AS outcome,
           (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM both_views
    UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (honest, label_homeless_risk_90d))))
    WINDOW w AS (PARTITION BY feature, honest ORDER BY value)
), measured AS (
    SELECT feature, honest, ${auc_from_ranks} AS auc FROM ranked GROUP BY ALL
)
SELECT feature, max(auc) FILTER (NOT honest) AS open_ended_auc,
       max(auc) FILTER (honest) AS point_in_time_auc,
       abs(open_ended_auc - 0.5) - abs(point_in_time_auc - 0.5) AS leaked_auc
FROM measured
GROUP BY feature
