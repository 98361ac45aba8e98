-- Alphabetical (code point) index of each stored player's position; -1 when missing.
WITH vocab AS (
  SELECT position, CAST(dense_rank() OVER (ORDER BY position) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT position FROM squad_players WHERE position IS NOT NULL)
)
SELECT p.player_id, p.position, coalesce(v.idx, -1) AS position_index
FROM squad_players p LEFT JOIN vocab v ON p.position = v.position
