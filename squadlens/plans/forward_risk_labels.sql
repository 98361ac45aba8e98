-- 0.7 x rule prior plus injury recency from the stored summary, clamped, with a keyed label.
WITH ps AS (
  SELECT pl.player_id, coalesce(pl.age, 25) AS age, upper(coalesce(pl.position, 'MF')) AS position,
         coalesce(pf.minutes_played, 0) AS minutes, coalesce(pf.fouls_committed, 0) AS fouls,
         coalesce(pf.tackles, 0) AS tackles, pf.performance_id
  FROM squad_players pl JOIN squad_performance pf ON pl.player_id = pf.player_id
), p AS (
  SELECT ps.*,
         0.12 + CASE WHEN age > 30 THEN 0.08 ELSE 0 END + CASE WHEN age > 32 THEN 0.10 ELSE 0 END
              + CASE WHEN regexp_matches(position, 'CB|LB|RB|FB') THEN 0.05 ELSE 0 END
              + CASE WHEN regexp_matches(position, 'CF|ST|FW') THEN 0.04 ELSE 0 END
              + CASE WHEN minutes > 2500 THEN 0.06 ELSE 0 END + CASE WHEN minutes > 3000 THEN 0.08 ELSE 0 END
              + CASE WHEN fouls > 40 THEN 0.03 ELSE 0 END + CASE WHEN tackles > 60 THEN 0.03 ELSE 0 END AS prior,
         date_diff('day', s.last_injury_date, DATE '2024-06-30') AS days
  FROM ps LEFT JOIN injury_summary_store s ON ps.player_id = s.player_id
), r AS (
  SELECT performance_id, player_id, days,
         least(1, greatest(0, 0.7 * prior + CASE WHEN days < 90 THEN 0.15 WHEN days < 180 THEN 0.08 ELSE 0 END))
           AS risk
  FROM p
)
SELECT performance_id, player_id, CAST(round(risk, 3) AS DECIMAL(4,3)) AS injury_risk_score,
       coalesce(days < 180, false) AS recent_injury_history,
       CAST(('0x' || substr(md5(concat_ws(':', '42', 'forward_label', CAST(player_id AS VARCHAR))), 1, 13)) AS BIGINT)
         / pow(16, 13) < CAST(risk AS DOUBLE) AS injured_next_month
FROM r
