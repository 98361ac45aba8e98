-- Eight-factor risk score ranked within position; the 50 highest, ties at the edge kept.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.position, p.team, p.league, p.age, f.*
    FROM squad_players p JOIN squad_performance f USING (player_id)
    WHERE f.minutes_played > 360 AND f.games_played >= 5
), factors AS (
    SELECT performance_id, player_id, player_name, position, team, league,
        CAST(CASE WHEN age < 20 THEN 0.35 WHEN age <= 23 THEN 0.31 WHEN age <= 27 THEN 0.27
                  WHEN age <= 30 THEN 0.31 WHEN age <= 33 THEN 0.35 ELSE 0.40 END AS DOUBLE) AS age_factor,
        minutes_played::DOUBLE / NULLIF(games_played, 0) AS mpg,
        CAST(fouls_committed + fouls_drawn AS DOUBLE) AS fouls_involved,
        CAST(tackles + number_of_times_dribbled_past_by_opponent AS DOUBLE) AS tackle_exposure,
        CAST(2 * tackles + 1.5 * (fouls_committed + progressive_carries + shots_blocked)
             + 1.3 * number_attempts_take_on_defender + 1.2 * (aerial_duels_won + aerial_duels_lost) AS DOUBLE) AS recovery_demand,
        CAST(dispossessed_carries + missed_carries AS DOUBLE) AS control_errors,
        CAST(0.25 * (progressive_carries + progressive_carry_distance) + 0.2 * successful_dribbles_leading_to_shot
             + 0.15 * (number_attempts_take_on_defender + aerial_duels_won + aerial_duels_lost) AS DOUBLE) AS high_intensity_score,
        CAST(1.2 * progressive_carries + total_carry_distance + 0.7 * (carries + progressive_passes_count)
             + 0.5 * (aerial_duels_won + shots + number_of_loose_balls_recovered + tackles_won)
             + 0.3 * passes_attempted AS DOUBLE) AS fatigue_per_90
    FROM ps
), scored AS (
    SELECT *,
        0.15::DOUBLE * age_factor
        + 0.20::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY mpg ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY fouls_involved ASC NULLS LAST)
        + 0.15::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY tackle_exposure ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY recovery_demand ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY control_errors ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY high_intensity_score ASC NULLS LAST)
        + 0.10::DOUBLE * percent_rank() OVER (PARTITION BY position ORDER BY fatigue_per_90 ASC NULLS LAST) AS risk_score
    FROM factors
), ranked AS (
    SELECT *, CAST(rank() OVER (ORDER BY risk_score DESC) AS INTEGER) AS overall_rank FROM scored
)
SELECT performance_id, player_id, player_name, position, team, league, age_factor, risk_score,
    CASE WHEN risk_score >= 0.8 THEN 'CRITICAL' WHEN risk_score >= 0.65 THEN 'VERY HIGH'
         WHEN risk_score >= 0.5 THEN 'HIGH' WHEN risk_score >= 0.35 THEN 'MODERATE' ELSE 'LOW' END AS risk_category,
    overall_rank
FROM ranked WHERE overall_rank <= 50
