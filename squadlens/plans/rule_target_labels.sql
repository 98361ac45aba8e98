-- Five workload and age rules; rows that meet none get a keyed 5 % draw on (seed 42, player).
WITH ps AS (
  SELECT pl.player_id, pl.age, pf.*
  FROM squad_players pl JOIN squad_performance pf ON pl.player_id = pf.player_id
), f AS (
  SELECT performance_id, player_id, age, fouls_committed, yellow_cards,
         CAST(minutes_played AS DOUBLE)
           / CAST(CASE WHEN games_played = 0 THEN 1 ELSE games_played END AS DOUBLE) AS mpg,
         CAST(tackles + aerial_duels_won + aerial_duels_lost + blocks + clearances AS DOUBLE)
           / CAST(CASE WHEN games_played = 0 THEN 1 ELSE games_played END AS DOUBLE) AS physical_per_game,
         90.0::DOUBLE * (CAST(errors_leading_to_opponent_shot + dispossessed_carries + missed_carries AS DOUBLE)
           / CAST(CASE WHEN minutes_played = 0 THEN 1 ELSE minutes_played END AS DOUBLE)) AS error_rate,
         2 * tackles + 1.5 * (fouls_committed + progressive_carries + shots_blocked)
           + 1.3 * number_attempts_take_on_defender + 1.2 * (aerial_duels_won + aerial_duels_lost) AS recovery_demand
  FROM ps
), r AS (
  SELECT performance_id, player_id,
         coalesce(mpg > 85 AND age > 30, false)
         OR coalesce(fouls_committed > 2 AND yellow_cards > 0.3, false)
         OR coalesce(mpg > 75 AND physical_per_game > 15, false)
         OR coalesce(error_rate > 1 AND age > 28, false)
         OR coalesce(recovery_demand > 100 AND age > 29, false) AS rule_hit,
         CAST(('0x' || substr(md5(concat_ws(':', '42', 'rule_target', CAST(player_id AS VARCHAR))), 1, 13)) AS BIGINT)
           / pow(16, 13) AS u
  FROM f
)
SELECT performance_id, player_id, rule_hit, CAST(CASE WHEN rule_hit OR u < 0.05 THEN 1 ELSE 0 END AS INTEGER) AS label
FROM r
