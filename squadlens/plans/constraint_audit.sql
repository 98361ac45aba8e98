-- Key, not-null and reference violations; a duplicated key counts every row carrying it.
WITH pk AS (
  SELECT 'players_pk' AS check_name, player_id AS k FROM squad_players
  UNION ALL SELECT 'performance_pk', performance_id FROM squad_performance
  UNION ALL SELECT 'events_pk', injury_id FROM injury_events
  UNION ALL SELECT 'summary_pk', player_id FROM injury_summary_store
), pk_counts AS (
  SELECT check_name, k, count(*) AS n FROM pk GROUP BY check_name, k
), pk_v AS (
  SELECT check_name, CAST(coalesce(sum(CASE WHEN k IS NULL OR n > 1 THEN n END), 0) AS BIGINT) AS violations
  FROM pk_counts GROUP BY check_name
), fk AS (
  SELECT 'performance_player_fk' AS check_name, player_id FROM squad_performance
  UNION ALL SELECT 'events_player_fk', player_id FROM injury_events
  UNION ALL SELECT 'summary_player_fk', player_id FROM injury_summary_store
), fk_v AS (
  SELECT check_name,
         count(*) FILTER (WHERE player_id IS NULL
                          OR player_id NOT IN (SELECT player_id FROM squad_players WHERE player_id IS NOT NULL))
           AS violations
  FROM fk GROUP BY check_name
)
SELECT check_name, violations FROM pk_v
UNION ALL
SELECT 'players_name_null', count(*) FILTER (WHERE player_name IS NULL) FROM squad_players
UNION ALL
SELECT check_name, violations FROM fk_v
