SELECT DISTINCT risk_score AS threshold, count(*) OVER w AS flagged,
       (sum(outcome) OVER w)::BIGINT AS tp, tp / flagged AS precision,
       tp / nullif(sum(outcome) OVER (), 0) AS recall,
       (flagged - tp) / nullif(sum(1 - outcome) OVER (), 0) AS false_positive_rate
FROM (${score_outcomes})
WINDOW w AS (ORDER BY risk_score DESC)
