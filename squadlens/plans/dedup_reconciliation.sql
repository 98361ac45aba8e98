-- Rows and distinct names before the transfer merge; after it, one row per distinct name.
SELECT 'before' AS stage, count(*) AS rows, count(DISTINCT player) AS distinct_names FROM stat_extract
UNION ALL
SELECT 'after', count(DISTINCT player), count(DISTINCT player) FROM stat_extract
