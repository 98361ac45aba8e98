-- Numeric and date profile; dates as days since 1970-01-01, quartiles interpolated.
WITH perf AS (
  SELECT COLUMNS(* EXCLUDE (created_at))::DOUBLE FROM squad_performance
), perf_long AS (
  SELECT * FROM perf UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), ev AS (
  SELECT CAST(injury_id AS DOUBLE) AS injury_id, CAST(player_id AS DOUBLE) AS player_id,
         CAST(date_diff('day', DATE '1970-01-01', injury_date) AS DOUBLE) AS injury_date,
         CAST(date_diff('day', DATE '1970-01-01', return_date) AS DOUBLE) AS return_date,
         CAST(days_out AS DOUBLE) AS days_out
  FROM injury_events
), ev_long AS (
  SELECT * FROM ev UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
), long AS (
  SELECT 'squad_performance' AS table_name, column_name, value FROM perf_long
  UNION ALL
  SELECT 'injury_events', column_name, value FROM ev_long
)
SELECT table_name, column_name, count(*) AS rows, count(value) AS non_null, avg(value) AS mean,
       stddev_samp(value) AS stddev, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q3, max(value) AS max
FROM long
GROUP BY table_name, column_name
