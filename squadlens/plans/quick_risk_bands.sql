-- Table sizes and quick-risk band counts.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, p.age, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
), loads AS (
    SELECT performance_id, player_id, player_name, position, team, league, age,
        CAST(tackles + interceptions AS DECIMAL(12,2)) AS defensive_load,
        CAST(carries + passes_attempted AS DECIMAL(12,2)) AS ball_load,
        CAST(fouls_committed + fouls_drawn AS DECIMAL(12,2)) AS fouls_involved,
        CAST(yellow_cards + 2 * red_cards AS DECIMAL(12,2)) AS card_load,
        CAST(errors_leading_to_opponent_shot + dispossessed_carries AS DECIMAL(12,2)) AS fatigue,
        minutes_played::DOUBLE / NULLIF(games_played, 0) AS mpg
    FROM ps
), q AS (
    SELECT performance_id, player_id, player_name, position, team, league, age, defensive_load, ball_load,
        fouls_involved, card_load, fatigue,
        CAST(0.4 + CASE WHEN age > 30 THEN 0.2 ELSE 0.0 END + CASE WHEN mpg > 80 THEN 0.2 ELSE 0.0 END
             + CASE WHEN fouls_involved > 50 THEN 0.1 ELSE 0.0 END + CASE WHEN fatigue > 10 THEN 0.1 ELSE 0.0 END
             AS DECIMAL(3,1)) AS quick_risk_score
    FROM loads
)
SELECT (SELECT count(*) FROM squad_players) AS players, (SELECT count(*) FROM squad_performance) AS performance_rows,
    count(*) FILTER (WHERE quick_risk_score >= 0.7) AS critical,
    count(*) FILTER (WHERE quick_risk_score >= 0.5 AND quick_risk_score < 0.7) AS high,
    count(*) FILTER (WHERE quick_risk_score >= 0.3 AND quick_risk_score < 0.5) AS moderate,
    count(*) FILTER (WHERE quick_risk_score < 0.3) AS low
FROM q
