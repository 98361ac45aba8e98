-- One row per player id of the stored performance table, counters summed.
SELECT player_id,
       count(*) AS rows,
       CAST(coalesce(sum(minutes_played), 0) AS BIGINT) AS minutes_played,
       CAST(coalesce(sum(games_played), 0) AS BIGINT) AS games_played,
       CAST(coalesce(sum(games_started), 0) AS BIGINT) AS games_started,
       CAST(coalesce(sum(goals), 0) AS DECIMAL(16,2)) AS goals,
       CAST(coalesce(sum(assists), 0) AS DECIMAL(16,2)) AS assists,
       CAST(coalesce(sum(shots), 0) AS DECIMAL(16,2)) AS shots,
       CAST(coalesce(sum(shots_on_target), 0) AS DECIMAL(16,2)) AS shots_on_target,
       CAST(coalesce(sum(passes_completed), 0) AS DECIMAL(16,2)) AS passes_completed,
       CAST(coalesce(sum(passes_attempted), 0) AS DECIMAL(16,2)) AS passes_attempted,
       CAST(coalesce(sum(tackles), 0) AS DECIMAL(16,2)) AS tackles,
       CAST(coalesce(sum(tackles_won), 0) AS DECIMAL(16,2)) AS tackles_won,
       CAST(coalesce(sum(interceptions), 0) AS DECIMAL(16,2)) AS interceptions,
       CAST(coalesce(sum(blocks), 0) AS DECIMAL(16,2)) AS blocks,
       CAST(coalesce(sum(clearances), 0) AS DECIMAL(16,2)) AS clearances,
       CAST(coalesce(sum(fouls_committed), 0) AS DECIMAL(16,2)) AS fouls_committed,
       CAST(coalesce(sum(fouls_drawn), 0) AS DECIMAL(16,2)) AS fouls_drawn,
       CAST(coalesce(sum(yellow_cards), 0) AS DECIMAL(16,2)) AS yellow_cards,
       CAST(coalesce(sum(red_cards), 0) AS DECIMAL(16,2)) AS red_cards,
       CAST(CASE WHEN coalesce(sum(passes_attempted), 0) = 0 THEN 0
                 ELSE round(100 * CAST(coalesce(sum(passes_completed), 0) AS DECIMAL(18,2))
                            / CAST(sum(passes_attempted) AS DECIMAL(18,2)), 2) END AS DECIMAL(7,2))
         AS pass_completion_percentage,
       max(created_at) AS created_at
FROM squad_performance
GROUP BY player_id
