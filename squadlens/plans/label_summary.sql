-- Rows, positives, rate, mean risk and usability of the prior-based label table.
WITH labels AS (
  WITH ps AS (
    SELECT pf.performance_id, pl.player_id, coalesce(pl.age, 25) AS age, upper(coalesce(pl.position, 'MF')) AS position,
           coalesce(pf.minutes_played, 0) AS minutes,
           CAST(trunc(coalesce(pf.fouls_committed, 0)) AS BIGINT) AS fouls,
           CAST(trunc(coalesce(pf.tackles, 0)) AS BIGINT) AS tackles
    FROM squad_players pl JOIN squad_performance pf ON pl.player_id = pf.player_id
  ), u AS (
    SELECT ps.*,
           (CAST(('0x' || substr(md5(concat_ws(':', '42', 'prior_noise/1', CAST(player_id AS VARCHAR))), 1, 13)) AS BIGINT)
             + 0.5) / pow(16, 13) AS u1,
           CAST(('0x' || substr(md5(concat_ws(':', '42', 'prior_noise/2', CAST(player_id AS VARCHAR))), 1, 13)) AS BIGINT)
             / pow(16, 13) AS u2,
           CAST(('0x' || substr(md5(concat_ws(':', '42', 'prior_label', CAST(player_id AS VARCHAR))), 1, 13)) AS BIGINT)
             / pow(16, 13) AS u3,
           0.12 + CASE WHEN age > 30 THEN 0.08 ELSE 0 END + CASE WHEN age > 32 THEN 0.10 ELSE 0 END
                + CASE WHEN regexp_matches(position, 'CB|LB|RB|FB') THEN 0.05 ELSE 0 END
                + CASE WHEN regexp_matches(position, 'CF|ST|FW') THEN 0.04 ELSE 0 END
                + CASE WHEN minutes > 2500 THEN 0.08 ELSE 0 END + CASE WHEN minutes > 3000 THEN 0.12 ELSE 0 END
                + CASE WHEN fouls > 50 THEN 0.04 ELSE 0 END + CASE WHEN tackles > 80 THEN 0.03 ELSE 0 END AS prior
    FROM ps
  ), r AS (
    SELECT *, least(0.80, greatest(0.02, CAST(prior AS DOUBLE)
                + 0.06 * sqrt(-2.0 * ln(u1)) * cos(2.0 * pi() * u2))) AS risk
    FROM u
  )
  SELECT performance_id, player_id, CAST(round(prior, 3) AS DECIMAL(4,3)) AS prior,
         CAST(round(risk, 3) AS DECIMAL(4,3)) AS injury_risk_score,
         CAST(round(least(1.0, CAST(minutes AS DOUBLE) / 3000.0), 3) AS DECIMAL(4,3)) AS fatigue_score,
         u3 < risk AS injured_next_month,
         DATE '2024-06-30' AS prediction_date
  FROM r
)
SELECT count(*) AS rows, count(*) FILTER (WHERE injured_next_month) AS positives,
       coalesce(CAST(count(*) FILTER (WHERE injured_next_month) AS DOUBLE) / nullif(count(*), 0), 0.0) AS rate,
       avg(CAST(injury_risk_score AS DOUBLE)) AS mean_risk,
       count(*) FILTER (WHERE injured_next_month) >= 1 AS usable
FROM labels
