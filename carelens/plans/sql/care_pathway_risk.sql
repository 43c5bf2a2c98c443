WITH RECURSIVE visits AS (
    SELECT *, dense_rank() OVER (ORDER BY facility_name, service_line) AS state
    FROM (${current_encounters})
    WHERE admit_date IS NOT NULL AND facility_name IS NOT NULL AND service_line IS NOT NULL
), moves AS MATERIALIZED (
    SELECT state, facility_name, service_line,
           facility_name IN (SELECT facility_name FROM config_homeless_facilities) AS is_listed,
           lead(state) OVER (PARTITION BY patient_id ORDER BY admit_date, encounter_id) AS target
    FROM visits
), reach(step, state, chance) AS (
    SELECT DISTINCT 0, state, is_listed::DOUBLE FROM moves
    UNION ALL
    SELECT step + 1, m.state,
           if(is_listed, 1, coalesce(avg(chance) FILTER (target IS NOT NULL), 0))
    FROM moves m JOIN reach r ON r.state = coalesce(target, m.state)
    WHERE step < 10
    GROUP BY step, m.state, is_listed
)
SELECT facility_name, service_line, is_listed, count(target) AS transitions,
       any_value(near.chance) AS reach_1, any_value(far.chance) AS reach_10
FROM moves m
JOIN reach near ON near.state = m.state AND near.step = 1
JOIN reach far ON far.state = m.state AND far.step = 10
GROUP BY ALL
