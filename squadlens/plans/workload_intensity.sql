-- Workload intensity: nine load scores ranked within position for regular players.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, p.age, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
    WHERE f.minutes_played > 500 AND f.games_played >= 5
), base AS (
    SELECT *,
        minutes_played::DOUBLE / NULLIF(games_played, 0) AS mpg,
        CAST(0.5 * (tackles_won + interceptions + number_of_dribblers_tackled) + 0.25 * aerial_duels_won
             + 0.1 * (clearances + shots_blocked + passes_blocked + number_of_loose_balls_recovered) AS DOUBLE) AS dap90,
        CAST(0.7 * assists + 0.5 * assisted_shots + 0.25 * (shot_creating_actions + successful_dribbles_leading_to_shot)
             + 0.1 * (progressive_passes_count + pass_completion_percentage) + 0.05 * progressive_carries
             + 0.01 * completed_crosses_into_18 AS DOUBLE) AS cap90,
        CAST(assists + 0.8 * goals_per_shot_on_target + 0.5 * (shots_on_target + shots_leading_to_goal_scoring_shot)
             + 0.2 * successful_dribbles_leading_to_goal + 0.1 * shots_leading_to_another_shot AS DOUBLE) AS oap90,
        0.25 * (progressive_carries + progressive_carry_distance) + 0.2 * successful_dribbles_leading_to_shot
             + 0.15 * (number_attempts_take_on_defender + aerial_duels_won + aerial_duels_lost) AS his_dec,
        CAST(0.5 * fouls_committed + yellow_cards + 3 * red_cards AS DOUBLE) AS discipline_score,
        CAST(progressive_carries + progressive_passes_count AS DOUBLE) AS progressive_actions
    FROM ps
), scores AS (
    SELECT *,
        CAST(his_dec AS DOUBLE) AS high_intensity_score,
        mpg * (0.4::DOUBLE + 0.2::DOUBLE * games_played / 295::DOUBLE) + 0.25 * his_dec
            + 0.15 * (tackles + interceptions + clearances + blocks) AS fatigue_score,
        0.4::DOUBLE * (mpg + (0.5 * (tackles_won + interceptions + number_of_dribblers_tackled) + 0.25 * aerial_duels_won
             + 0.1 * (clearances + shots_blocked + passes_blocked + number_of_loose_balls_recovered)))
            + 0.3 * (assists + 0.8 * goals_per_shot_on_target + 0.5 * (shots_on_target + shots_leading_to_goal_scoring_shot)
             + 0.2 * successful_dribbles_leading_to_goal + 0.1 * shots_leading_to_another_shot)
            + 0.25 * (0.7 * assists + 0.5 * assisted_shots + 0.25 * (shot_creating_actions + successful_dribbles_leading_to_shot)
             + 0.1 * (progressive_passes_count + pass_completion_percentage) + 0.05 * progressive_carries
             + 0.01 * completed_crosses_into_18) AS composite_workload_score
    FROM base
), ranked AS (
    SELECT *,
        0.4::DOUBLE * fatigue_score + 0.2 * discipline_score + 0.1 * age AS injury_risk_index,
        percent_rank() OVER (PARTITION BY position ORDER BY mpg ASC NULLS LAST) AS mpg_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY dap90 ASC NULLS LAST) AS dap90_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY cap90 ASC NULLS LAST) AS cap90_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY oap90 ASC NULLS LAST) AS oap90_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY high_intensity_score ASC NULLS LAST) AS high_intensity_score_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY discipline_score ASC NULLS LAST) AS discipline_score_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY progressive_actions ASC NULLS LAST) AS progressive_actions_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY fatigue_score ASC NULLS LAST) AS fatigue_score_pct,
        percent_rank() OVER (PARTITION BY position ORDER BY composite_workload_score ASC NULLS LAST) AS composite_workload_score_pct
    FROM scores
)
SELECT performance_id, player_id, player_name, position, team, league,
    mpg, dap90, cap90, oap90, high_intensity_score, discipline_score, progressive_actions, fatigue_score,
    composite_workload_score, injury_risk_index,
    mpg_pct, dap90_pct, cap90_pct, oap90_pct, high_intensity_score_pct, discipline_score_pct,
    progressive_actions_pct, fatigue_score_pct, composite_workload_score_pct, age,
    CASE WHEN mpg_pct > 0.9 AND greatest(dap90_pct, cap90_pct, oap90_pct) > 0.9 THEN 'VERY HIGH'
         WHEN mpg_pct > 0.7 AND greatest(dap90_pct, cap90_pct, oap90_pct) > 0.8 THEN 'HIGH'
         WHEN mpg_pct > 0.5 THEN 'MODERATE' ELSE 'LOW' END AS workload_risk
FROM ranked
