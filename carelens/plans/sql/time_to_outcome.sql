WITH followed AS (
    SELECT ${risk_category} AS risk_category, prediction_date::DATE AS scored_on, (
        SELECT min(admit_date)::DATE FROM (${outcome_visits}) v
        WHERE v.patient_id = s.patient_id
          AND admit_date::DATE BETWEEN prediction_date::DATE AND DATE '2024-11-30'
    ) AS event_on
    FROM patient_risk_scores s
    WHERE risk_score BETWEEN 0 AND 1 AND prediction_date < DATE '2024-12-01'
), counted AS (
    SELECT risk_category, (coalesce(event_on, DATE '2024-11-30') - scored_on)::INT AS days,
           count(event_on) AS events, count(*) - count(event_on) AS censored
    FROM followed GROUP BY ALL
), exposed AS (
    SELECT risk_category, days, (
        SELECT sum(events + censored) FROM counted later
        WHERE later.risk_category = c.risk_category AND later.days >= c.days
    )::BIGINT AS at_risk, events, censored
    FROM counted c
)
SELECT *, product(1 - events / at_risk) OVER (PARTITION BY risk_category ORDER BY days) AS survival
FROM exposed
