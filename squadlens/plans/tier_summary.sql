-- Players, injuries, rate, mean age and minutes per predicted tier.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
SELECT CASE WHEN score <= 0.3 THEN 'Low' WHEN score <= 0.5 THEN 'Moderate' WHEN score <= 0.7 THEN 'High' ELSE 'Critical' END AS tier,
    count(*) AS players, CAST(sum(actual) AS BIGINT) AS injuries, round(sum(actual)::DOUBLE / count(*), 2) AS injury_rate,
    round(avg(p.age::DOUBLE), 2) AS avg_age, round(avg(f.minutes_played::DOUBLE), 2) AS avg_minutes
FROM s JOIN squad_players p USING (player_id) JOIN squad_performance f USING (player_id) GROUP BY 1
