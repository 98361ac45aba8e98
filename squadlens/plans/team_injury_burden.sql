-- Per team injury burden at 2024-06-30, ranked by days lost.
WITH ev AS (
    SELECT player_id, count(*) AS n, sum(days_out) AS days, bool_or(return_date > DATE '2024-06-30') AS now_out
    FROM injury_events WHERE injury_date <= DATE '2024-06-30' GROUP BY player_id
), heavy AS (
    SELECT player_id, bool_or(minutes_played > (SELECT avg(minutes_played::DOUBLE) FROM squad_performance)) AS heavy
    FROM squad_performance GROUP BY player_id
), pp AS (
    SELECT p.player_id, p.team, ev.n, ev.days, ev.now_out, s.injury_prone_score, heavy.heavy
    FROM squad_players p LEFT JOIN ev USING (player_id) LEFT JOIN injury_summary_store s USING (player_id)
    LEFT JOIN heavy USING (player_id)
), t AS (
    SELECT team, count(DISTINCT player_id) AS squad_size,
        count(DISTINCT CASE WHEN coalesce(n, 0) > 0 THEN player_id END) AS injured_players,
        CAST(coalesce(sum(n), 0) AS BIGINT) AS injuries, CAST(coalesce(sum(days), 0) AS BIGINT) AS days_lost,
        count(DISTINCT CASE WHEN now_out THEN player_id END) AS currently_injured,
        count(DISTINCT CASE WHEN coalesce(n, 0) > 0 AND coalesce(heavy, false) THEN player_id END) AS heavy_minutes_injured,
        avg(CAST(coalesce(injury_prone_score, 0) AS DOUBLE)) AS avg_proneness
    FROM pp GROUP BY team
)
SELECT team, squad_size, injured_players, round(100.0::DOUBLE * injured_players / squad_size, 2) AS injury_rate,
    injuries, days_lost, currently_injured, heavy_minutes_injured, avg_proneness,
    CASE WHEN avg_proneness > 0.5 THEN 'high' WHEN avg_proneness > 0.3 THEN 'moderate' ELSE 'low' END AS burden,
    CAST(rank() OVER (ORDER BY days_lost DESC) AS INTEGER) AS days_rank
FROM t
