-- Under-21 and under-23 injured players compared.
WITH y AS (
    SELECT f.performance_id, p.player_id, p.player_name, p.age, p.team, s.total_injuries, s.total_days_injured,
        s.injury_prone_score, f.minutes_played::DOUBLE / NULLIF(f.games_played, 0) AS mpg
    FROM squad_players p JOIN squad_performance f USING (player_id) JOIN injury_summary_store s USING (player_id)
    WHERE p.age <= 23
)
SELECT CASE WHEN age <= 21 THEN 'U21' ELSE 'U23' END AS age_group, count(*) AS players,
    avg(total_injuries::DOUBLE) AS avg_injuries, avg(total_days_injured::DOUBLE) AS avg_days,
    avg(injury_prone_score::DOUBLE) AS avg_proneness, avg(mpg) AS avg_mpg
FROM y GROUP BY 1
