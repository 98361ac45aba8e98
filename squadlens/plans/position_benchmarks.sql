-- Mean and sample deviation of six workload metrics per position and league.
WITH ps AS (
    SELECT p.position, p.league, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
)
SELECT position, league, count(*) AS n,
    avg(minutes_played::DOUBLE) AS minutes_mean, stddev_samp(minutes_played::DOUBLE) AS minutes_std,
    avg(CAST(tackles + interceptions AS DOUBLE)) AS tackles_interceptions_mean,
    stddev_samp(CAST(tackles + interceptions AS DOUBLE)) AS tackles_interceptions_std,
    avg(passes_attempted::DOUBLE) AS passes_mean, stddev_samp(passes_attempted::DOUBLE) AS passes_std,
    avg(carries::DOUBLE) AS carries_mean, stddev_samp(carries::DOUBLE) AS carries_std,
    avg(fouls_committed::DOUBLE) AS fouls_mean, stddev_samp(fouls_committed::DOUBLE) AS fouls_std,
    avg(CAST(aerial_duels_won + aerial_duels_lost AS DOUBLE)) AS aerials_mean,
    stddev_samp(CAST(aerial_duels_won + aerial_duels_lost AS DOUBLE)) AS aerials_std
FROM ps GROUP BY position, league
