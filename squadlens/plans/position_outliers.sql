-- Z-scores of five workload metrics against position and league benchmarks; unusual rows only.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
), v AS (
    SELECT performance_id, player_id, player_name, position, team, league,
        minutes_played::DOUBLE AS m, CAST(tackles + interceptions AS DOUBLE) AS ti,
        passes_attempted::DOUBLE AS pa, carries::DOUBLE AS ca, fouls_committed::DOUBLE AS fo
    FROM ps
), b AS (
    SELECT position, league, avg(m) AS m_mean, stddev_samp(m) AS m_std, avg(ti) AS ti_mean, stddev_samp(ti) AS ti_std,
        avg(pa) AS pa_mean, stddev_samp(pa) AS pa_std, avg(ca) AS ca_mean, stddev_samp(ca) AS ca_std,
        avg(fo) AS fo_mean, stddev_samp(fo) AS fo_std
    FROM v GROUP BY position, league
), z AS (
    SELECT v.performance_id, v.player_id, v.player_name, v.position, v.team, v.league,
        CASE WHEN m_std IS NULL OR m_std = 0 THEN NULL ELSE (m - m_mean) / m_std END AS minutes_z,
        CASE WHEN ti_std IS NULL OR ti_std = 0 THEN NULL ELSE (ti - ti_mean) / ti_std END AS tackles_interceptions_z,
        CASE WHEN pa_std IS NULL OR pa_std = 0 THEN NULL ELSE (pa - pa_mean) / pa_std END AS passes_z,
        CASE WHEN ca_std IS NULL OR ca_std = 0 THEN NULL ELSE (ca - ca_mean) / ca_std END AS carries_z,
        CASE WHEN fo_std IS NULL OR fo_std = 0 THEN NULL ELSE (fo - fo_mean) / fo_std END AS fouls_z
    FROM v JOIN b ON v.position IS NOT DISTINCT FROM b.position AND v.league IS NOT DISTINCT FROM b.league
)
SELECT *,
    CASE WHEN abs(minutes_z) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS minutes_status,
    CASE WHEN abs(tackles_interceptions_z) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS tackles_interceptions_status,
    CASE WHEN abs(passes_z) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS passes_status,
    CASE WHEN abs(carries_z) > 2 THEN 'OUTLIER' ELSE 'NORMAL' END AS carries_status,
    CASE WHEN fouls_z > 2 THEN 'HIGH_RISK' ELSE 'NORMAL' END AS fouls_status,
    coalesce(abs(minutes_z), 0) + coalesce(abs(tackles_interceptions_z), 0) + coalesce(abs(passes_z), 0)
        + coalesce(abs(carries_z), 0) + coalesce(abs(fouls_z), 0) AS total_deviation
FROM z
WHERE abs(minutes_z) > 1.5 OR abs(tackles_interceptions_z) > 1.5 OR abs(passes_z) > 1.5
   OR abs(carries_z) > 1.5 OR fouls_z > 1.5
