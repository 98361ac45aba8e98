-- Exact recovery-time quartiles per injury category and severity (groups of 10 or more).
SELECT injury_category, severity, count(*) AS n, avg(days_out::DOUBLE) AS mean_days,
    quantile_cont(days_out, 0.25) AS q1, quantile_cont(days_out, 0.5) AS median, quantile_cont(days_out, 0.75) AS q3,
    min(days_out) AS min_days, max(days_out) AS max_days,
    CASE WHEN quantile_cont(days_out, 0.5) <= 7 THEN 'quick' WHEN quantile_cont(days_out, 0.5) <= 21 THEN 'standard'
         WHEN quantile_cont(days_out, 0.5) <= 42 THEN 'extended' ELSE 'long-term' END AS recovery_class
FROM injury_events WHERE days_out > 0
GROUP BY injury_category, severity HAVING count(*) >= 10
