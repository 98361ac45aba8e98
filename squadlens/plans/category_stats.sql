-- Count and mean days out per injury category.
SELECT injury_category, count(*) AS injuries, round(avg(days_out::DOUBLE), 1) AS avg_days
FROM injury_events GROUP BY injury_category
