-- The Kaplan-Meier curve of the episodes.
WITH lengths AS (
    SELECT (coalesce(cured_on, last_day) - first_day)::INT AS duration_days, cured_on
    FROM {{violation_episodes}}
), steps AS (
    SELECT duration_days,
           (SELECT count(*) FROM lengths WHERE duration_days >= l.duration_days) AS at_risk,
           count(cured_on) AS cured,
           count(*) - count(cured_on) AS censored
    FROM lengths l
    GROUP BY duration_days
)
SELECT *, product(1 - cured / at_risk) OVER (ORDER BY duration_days) AS still_violating FROM steps
