SELECT insurance_status, ${threshold_band} AS risk_category, count(*) AS patients,
       sum(label_homeless_risk_90d)::BIGINT AS positives,
       sum(has_homelessness_flag)::BIGINT AS flagged_homeless,
       sum(ed_visits_12mo)::BIGINT AS ed_visits,
       avg(medication_adherence_rate) AS mean_adherence
FROM (SELECT *, historical_risk_score AS risk_score FROM (${training_data}))
GROUP BY ALL
