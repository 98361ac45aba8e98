-- Five headline counts: players, players with history, and dashboard status and risk.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.age, p.position, p.team, p.league, f.performance_id, f.minutes_played,
        f.games_played
    FROM squad_players p JOIN squad_performance f USING (player_id)
    WHERE f.minutes_played > 360
), ev AS (
    SELECT player_id,
        count(*) FILTER (WHERE injury_date >= DATE '2024-06-30' - INTERVAL 180 DAY) AS recent_180,
        bool_or(return_date > DATE '2024-06-30') AS injured_now
    FROM injury_events WHERE injury_date <= DATE '2024-06-30' GROUP BY player_id
), dash AS (
    SELECT ps.player_id, ps.performance_id, ps.player_name, ps.age, ps.position, ps.team, ps.league,
        ps.minutes_played, ps.games_played,
        CAST(round(ps.minutes_played::DECIMAL(12,1) / NULLIF(ps.games_played, 0), 1) AS DECIMAL(12,1)) AS avg_minutes_per_game,
        coalesce(s.total_injuries, 0) AS career_injuries,
        CAST(coalesce(s.injury_prone_score, 0) AS DECIMAL(5,3)) AS injury_prone_score,
        coalesce(s.chronic_injury_flag, false) AS chronic_injury_flag,
        s.last_injury_date,
        coalesce(ev.injured_now, false) AS currently_injured,
        CAST(coalesce(ev.recent_180, 0) AS BIGINT) AS recent_injuries,
        CAST(round(0.4 * coalesce(s.injury_prone_score, 0)
            + CASE WHEN ps.minutes_played::DOUBLE / NULLIF(ps.games_played, 0) > 85 THEN 0.2
                   WHEN ps.minutes_played::DOUBLE / NULLIF(ps.games_played, 0) > 75 THEN 0.1 ELSE 0.05 END
            + CASE WHEN ps.age > 32 THEN 0.15 WHEN ps.age > 29 THEN 0.10 WHEN ps.age > 26 THEN 0.05 ELSE 0.02 END
            + CASE WHEN s.last_injury_date > DATE '2024-06-30' - INTERVAL 60 DAY THEN 0.25
                   WHEN s.last_injury_date > DATE '2024-06-30' - INTERVAL 120 DAY THEN 0.15
                   WHEN s.last_injury_date > DATE '2024-06-30' - INTERVAL 180 DAY THEN 0.10 ELSE 0 END, 3)
            AS DECIMAL(6,3)) AS current_risk_score
    FROM ps LEFT JOIN injury_summary_store s USING (player_id) LEFT JOIN ev USING (player_id)
)
SELECT metric, value FROM (
    SELECT 1 AS i, 'total_players' AS metric, CAST((SELECT count(*) FROM squad_players) AS VARCHAR) AS value
    UNION ALL SELECT 2, 'players_with_history', CAST((SELECT count(*) FROM injury_summary_store s
        WHERE s.player_id IN (SELECT player_id FROM squad_players)) AS VARCHAR)
    UNION ALL SELECT 3, 'currently_injured', CAST((SELECT count(*) FILTER (WHERE currently_injured) FROM dash) AS VARCHAR)
    UNION ALL SELECT 4, 'high_risk', CAST((SELECT count(*) FILTER (WHERE current_risk_score >= 0.5) FROM dash) AS VARCHAR)
    UNION ALL SELECT 5, 'critical_risk', CAST((SELECT count(*) FILTER (WHERE current_risk_score >= 0.7) FROM dash) AS VARCHAR)
) ORDER BY i
