-- Players per risk category for every team, league and position, and overall.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, p.age, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
), factors AS (
    SELECT performance_id, player_id, player_name, position, team, league,
        CAST(CASE WHEN age < 20 THEN 0.35 WHEN age <= 23 THEN 0.32 WHEN age <= 27 THEN 0.29
                  WHEN age <= 30 THEN 0.32 WHEN age <= 33 THEN 0.35 ELSE 0.38 END AS DOUBLE) AS age_factor,
        minutes_played::DOUBLE / NULLIF(games_played, 0) AS mpg,
        CAST(fouls_committed + fouls_drawn AS DOUBLE) AS fouls_involved,
        CAST(tackles + number_of_times_dribbled_past_by_opponent AS DOUBLE) AS tackle_exposure,
        CAST(2 * tackles + 1.5 * (fouls_committed + progressive_carries + shots_blocked)
             + 1.3 * number_attempts_take_on_defender + 1.2 * (aerial_duels_won + aerial_duels_lost) AS DOUBLE) AS recovery_demand,
        CAST(dispossessed_carries + missed_carries AS DOUBLE) AS control_errors
    FROM ps
), scored AS (
    SELECT *,
        0.20::DOUBLE * age_factor
        + 0.25::DOUBLE * percent_rank() OVER (ORDER BY mpg ASC NULLS LAST)
        + 0.15::DOUBLE * percent_rank() OVER (ORDER BY fouls_involved ASC NULLS LAST)
        + 0.20::DOUBLE * percent_rank() OVER (ORDER BY tackle_exposure ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (ORDER BY recovery_demand ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (ORDER BY control_errors ASC NULLS LAST) AS risk_score
    FROM factors
), players AS (
    SELECT player_id, any_value(team) AS team, any_value(league) AS league, any_value(position) AS position,
        max(risk_score) AS score
    FROM (SELECT player_id, team, league, position, risk_score FROM scored) GROUP BY player_id
), scopes AS (
    SELECT 'team' AS scope, team AS name, score FROM players
    UNION ALL SELECT 'league', league, score FROM players
    UNION ALL SELECT 'position', position, score FROM players
    UNION ALL SELECT 'all', NULL, score FROM players
)
SELECT scope, name, count(*) AS players,
    count(*) FILTER (WHERE score >= 0.8) AS critical,
    count(*) FILTER (WHERE score >= 0.65 AND score < 0.8) AS very_high,
    count(*) FILTER (WHERE score >= 0.5 AND score < 0.65) AS high,
    count(*) FILTER (WHERE score >= 0.35 AND score < 0.5) AS moderate,
    count(*) FILTER (WHERE score < 0.35) AS low,
    count(*) FILTER (WHERE score >= 0.65) / count(*)::DOUBLE AS high_risk_share, avg(score) AS mean_score
FROM scopes GROUP BY scope, name
