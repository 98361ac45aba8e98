-- Gini coefficient of minutes within each team, from the sorted-values formula over the
-- rows with minutes; n counts all rows.
WITH ps AS (
    SELECT p.team, f.minutes_played::DOUBLE AS x FROM squad_players p JOIN squad_performance f USING (player_id)
), r AS (
    SELECT team, x, row_number() OVER (PARTITION BY team ORDER BY x NULLS LAST) AS i,
        count(*) OVER (PARTITION BY team) AS n, count(x) OVER (PARTITION BY team) AS m
    FROM ps
)
SELECT team, CAST(max(n) AS BIGINT) AS n, sum((2 * i - m - 1) * x) / NULLIF(max(m) * sum(x), 0) AS gini
FROM r GROUP BY team
