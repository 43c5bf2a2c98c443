SELECT threshold::DOUBLE AS threshold,
       count(*) FILTER (risk_score > threshold AND outcome = 1) AS tp,
       count(*) FILTER (risk_score > threshold AND outcome = 0) AS fp,
       count(*) FILTER (risk_score <= threshold AND outcome = 1) AS fn,
       count(*) FILTER (risk_score <= threshold AND outcome = 0) AS tn,
       tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (VALUES (0.3), (0.5), (0.7)) cuts(threshold) LEFT JOIN (${score_outcomes}) ON true
GROUP BY threshold
