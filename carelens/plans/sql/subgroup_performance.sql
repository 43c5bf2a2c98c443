WITH members AS (
    SELECT risk_score, outcome, (risk_score > 0.5)::INT AS flagged,
           unnest(['gender', 'insurance_status']) AS attribute,
           unnest([gender, insurance_status]) AS group_value
    FROM (${score_outcomes}) JOIN patients USING (patient_id)
), ranked AS (
    SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS midrank
    FROM members
    WINDOW w AS (PARTITION BY attribute, group_value ORDER BY risk_score)
)
SELECT attribute, group_value, count(*) AS patients, sum(outcome)::BIGINT AS positives,
       avg(outcome) FILTER (flagged = 1) AS precision,
       avg(flagged) FILTER (outcome = 1) AS recall,
       avg(flagged) FILTER (outcome = 0) AS false_positive_rate,
       ${auc_from_ranks} AS auc_score
FROM ranked
GROUP BY attribute, group_value
