WITH kept AS (
    SELECT * FROM social_flags
    QUALIFY row_number() OVER (
        PARTITION BY flag_id
        ORDER BY created_at DESC NULLS LAST, patient_id DESC, flag_type DESC NULLS LAST,
                 flag_date DESC NULLS LAST, severity_score DESC NULLS LAST, source DESC NULLS LAST,
                 is_active DESC NULLS LAST
    ) = 1
)
SELECT patient_id, count(*) FILTER (is_active) AS active_flags,
       max(if(is_active AND flag_type = 'homelessness', 1, 0)) AS has_homelessness_flag,
       max(if(is_active AND flag_type = 'food_insecurity', 1, 0)) AS has_food_insecurity_flag,
       max(if(is_active AND flag_type = 'housing_unstable', 1, 0)) AS has_housing_unstable_flag,
       avg(severity_score) FILTER (is_active) AS avg_sdoh_severity
FROM kept
GROUP BY patient_id
