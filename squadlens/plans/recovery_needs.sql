-- Recovery hours per match for players averaging over 45 minutes a game.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, p.age, f.*,
        f.minutes_played::DOUBLE / NULLIF(f.games_played, 0) AS mpg
    FROM squad_players p JOIN squad_performance f USING (player_id)
), loads AS (
    SELECT performance_id, player_id, player_name, position, team, league, age, mpg, games_played,
        CASE WHEN age <= 23 THEN 48 WHEN age <= 27 THEN 56 WHEN age <= 30 THEN 64 ELSE 72 END AS base,
        CAST(3 * tackles + 2.5 * fouls_committed + 2 * (aerial_duels_won + aerial_duels_lost)
             + 1.5 * (progressive_carries + number_attempts_take_on_defender) AS DOUBLE) AS intensity_load,
        CAST(2 * (fouls_committed + fouls_drawn) + tackles_won + number_of_times_dribbled_past_by_opponent
             + aerial_duels_won + aerial_duels_lost AS DOUBLE) AS contact_load,
        CAST(3 * progressive_carries + 2 * carries_into_18 + progressive_passes_count AS DOUBLE) AS sprint_load
    FROM ps WHERE mpg > 45
), hours AS (
    SELECT *, base + (0.5::DOUBLE * intensity_load + 0.3::DOUBLE * contact_load + 0.2::DOUBLE * sprint_load)
        / games_played AS recovery_hours
    FROM loads
)
SELECT performance_id, player_id, player_name, position, team, league, age, mpg, intensity_load, contact_load,
    sprint_load, recovery_hours,
    CASE WHEN recovery_hours > 96 THEN 'EXTENDED_RECOVERY_NEEDED' WHEN recovery_hours > 72 THEN 'HIGH_RECOVERY_NEEDS'
         ELSE 'NORMAL_RECOVERY' END AS recovery_status
FROM hours
