WITH placed AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY risk_score DESC, patient_id) - 1)
        // count(*) OVER () + 1 AS decile
    FROM (${score_outcomes})
)
SELECT decile::INT AS decile, count(*) AS patients, sum(outcome)::BIGINT AS positives,
       min(risk_score) AS min_score, avg(risk_score) AS mean_score, avg(outcome) AS outcome_rate,
       avg((risk_score - outcome) ** 2) AS brier_score,
       sum(sum(outcome)) OVER (ORDER BY decile) / nullif(sum(sum(outcome)) OVER (), 0)
           AS cumulative_recall
FROM placed
GROUP BY decile
