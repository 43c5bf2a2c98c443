WITH labelled AS (${labelled_patients})
SELECT current_zip,
       EXISTS (SELECT 1 FROM config_risk_zipcodes WHERE zipcode = current_zip)::INT
           AS is_high_risk_zip,
       (SELECT coalesce(max(risk_weight), 0) FROM config_risk_zipcodes WHERE zipcode = current_zip)
           AS zip_risk_weight,
       count(*) AS patients, sum(label)::BIGINT AS positives, avg(label) AS outcome_rate,
       avg(label) / (SELECT nullif(avg(label), 0) FROM labelled) AS lift
FROM labelled
GROUP BY current_zip
