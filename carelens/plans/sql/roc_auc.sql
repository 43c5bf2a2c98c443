WITH ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM (${score_outcomes})
    WINDOW w AS (PARTITION BY model_version ORDER BY risk_score)
)
SELECT model_version, count(*) AS n_samples, sum(outcome)::BIGINT AS positives,
       avg(outcome) AS positive_rate, ${auc_from_ranks} AS auc_score
FROM ranked
GROUP BY model_version
