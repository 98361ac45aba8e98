-- Minutes spread per team and its three most-used players.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.team, f.performance_id, f.minutes_played
    FROM squad_players p JOIN squad_performance f USING (player_id)
), stats AS (
    SELECT team, count(DISTINCT player_id) AS players, avg(minutes_played::DOUBLE) AS avg_minutes,
        stddev_samp(minutes_played::DOUBLE) AS minutes_variance, min(minutes_played) AS min_minutes,
        max(minutes_played) AS max_minutes
    FROM ps GROUP BY team
), top AS (
    SELECT team, string_agg(player_name || ' (' || minutes_played || ')', ', ' ORDER BY rn) AS top_players
    FROM (SELECT *, row_number() OVER (PARTITION BY team ORDER BY minutes_played DESC NULLS LAST, player_id,
                                       performance_id) AS rn FROM ps) t
    WHERE rn <= 3 GROUP BY team
)
SELECT s.team, players, avg_minutes, minutes_variance, min_minutes, max_minutes,
    round(100.0::DOUBLE * minutes_variance / NULLIF(avg_minutes, 0), 2) AS variation_pct,
    CASE WHEN minutes_variance / NULLIF(avg_minutes, 0) > 0.5 THEN 'HIGH'
         WHEN minutes_variance / NULLIF(avg_minutes, 0) > 0.3 THEN 'MODERATE' ELSE 'LOW' END AS workload_risk,
    top_players
FROM stats s LEFT JOIN top t ON s.team IS NOT DISTINCT FROM t.team
