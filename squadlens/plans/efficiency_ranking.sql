-- Outfield players by position-weighted output per 90 minutes; the 50 best, ties kept.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
    WHERE f.minutes_played >= 400 AND f.games_played >= 5 AND p.position IS NOT NULL AND p.position <> 'GK'
), p90 AS (
    SELECT performance_id, player_id, player_name, position, team, league,
        CAST(assists + goals_per_shot_on_target + shots_leading_to_another_shot + successful_dribbles_leading_to_goal
             + shots_leading_to_goal_scoring_shot AS DOUBLE) * 90.0::DOUBLE / minutes_played AS offence_p90,
        CAST(assists + assisted_shots + progressive_carries + progressive_passes_count + shot_creating_actions
             + passes_attempted + successful_dribbles_leading_to_shot AS DOUBLE) * 90.0::DOUBLE / minutes_played AS creation_p90,
        CAST(tackles_won + interceptions + number_of_dribblers_tackled + aerial_duels_won + clearances + shots_blocked
             + passes_blocked + number_of_loose_balls_recovered AS DOUBLE) * 90.0::DOUBLE / minutes_played AS defence_p90,
        CAST(fouls_committed AS DOUBLE) * 90.0::DOUBLE / minutes_played AS fouls_p90
    FROM ps
), scored AS (
    SELECT *,
        CASE position
            WHEN 'FW' THEN 0.4::DOUBLE * offence_p90 + 0.25::DOUBLE * creation_p90 + 0.15::DOUBLE * defence_p90
            WHEN 'MF' THEN 0.25::DOUBLE * offence_p90 + 0.35::DOUBLE * creation_p90 + 0.2::DOUBLE * defence_p90
            WHEN 'DF' THEN 0.15::DOUBLE * offence_p90 + 0.25::DOUBLE * creation_p90 + 0.4::DOUBLE * defence_p90
            WHEN 'MFFW' THEN 0.33::DOUBLE * offence_p90 + 0.32::DOUBLE * creation_p90 + 0.15::DOUBLE * defence_p90
            WHEN 'FWMF' THEN 0.33::DOUBLE * offence_p90 + 0.32::DOUBLE * creation_p90 + 0.15::DOUBLE * defence_p90
            WHEN 'MFDF' THEN 0.15::DOUBLE * offence_p90 + 0.33::DOUBLE * creation_p90 + 0.32::DOUBLE * defence_p90
            WHEN 'DFMF' THEN 0.15::DOUBLE * offence_p90 + 0.33::DOUBLE * creation_p90 + 0.32::DOUBLE * defence_p90
            WHEN 'FWDF' THEN 0.3::DOUBLE * offence_p90 + 0.2::DOUBLE * creation_p90 + 0.3::DOUBLE * defence_p90
            WHEN 'DFFW' THEN 0.3::DOUBLE * offence_p90 + 0.2::DOUBLE * creation_p90 + 0.3::DOUBLE * defence_p90
            ELSE 0.3::DOUBLE * offence_p90 + 0.3::DOUBLE * creation_p90 + 0.2::DOUBLE * defence_p90 END - 0.2::DOUBLE * fouls_p90 AS efficiency_score,
        CASE position
            WHEN 'FW' THEN 0.5::DOUBLE * offence_p90 + 0.3::DOUBLE * creation_p90 + 0.2::DOUBLE * defence_p90
            WHEN 'MF' THEN 0.3::DOUBLE * offence_p90 + 0.4::DOUBLE * creation_p90 + 0.3::DOUBLE * defence_p90
            WHEN 'DF' THEN 0.2::DOUBLE * offence_p90 + 0.3::DOUBLE * creation_p90 + 0.5::DOUBLE * defence_p90
            WHEN 'MFFW' THEN 0.4::DOUBLE * offence_p90 + 0.35::DOUBLE * creation_p90 + 0.25::DOUBLE * defence_p90
            WHEN 'FWMF' THEN 0.4::DOUBLE * offence_p90 + 0.35::DOUBLE * creation_p90 + 0.25::DOUBLE * defence_p90
            WHEN 'MFDF' THEN 0.25::DOUBLE * offence_p90 + 0.35::DOUBLE * creation_p90 + 0.4::DOUBLE * defence_p90
            WHEN 'DFMF' THEN 0.25::DOUBLE * offence_p90 + 0.35::DOUBLE * creation_p90 + 0.4::DOUBLE * defence_p90
            WHEN 'FWDF' THEN 0.35::DOUBLE * offence_p90 + 0.3::DOUBLE * creation_p90 + 0.35::DOUBLE * defence_p90
            WHEN 'DFFW' THEN 0.35::DOUBLE * offence_p90 + 0.3::DOUBLE * creation_p90 + 0.35::DOUBLE * defence_p90
            ELSE 0.33::DOUBLE * offence_p90 + 0.34::DOUBLE * creation_p90 + 0.33::DOUBLE * defence_p90 END AS ranking_score
    FROM p90
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY position ORDER BY ranking_score DESC) AS INTEGER) AS position_rank,
        rank() OVER (ORDER BY efficiency_score DESC) AS top_rank
    FROM scored
)
SELECT performance_id, player_id, player_name, position, team, league, offence_p90, creation_p90, defence_p90,
    fouls_p90, efficiency_score, position_rank,
    CASE WHEN position_rank <= 10 THEN 'ELITE' WHEN position_rank <= 20 THEN 'EXCELLENT'
         WHEN position_rank <= 30 THEN 'GOOD' ELSE 'AVERAGE' END AS tier
FROM ranked WHERE top_rank <= 50
