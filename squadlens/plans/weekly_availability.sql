-- Weekly availability per team, counted day by day: every day of every absence is a row.
WITH events AS (
    SELECT DISTINCT player_id, injury_date, injury_category,
        least(greatest(coalesce(return_date, injury_date + (days_out - 1), injury_date), injury_date), DATE '2024-06-30') AS last_day
    FROM injury_events WHERE injury_date <= DATE '2024-06-30'
), days AS (
    SELECT DISTINCT player_id, CAST(unnest(generate_series(injury_date::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day
    FROM events
), squads AS (
    SELECT DISTINCT player_id, team FROM squad_players
), sizes AS (
    SELECT team, count(DISTINCT player_id) AS squad_size FROM squads GROUP BY team
), lost AS (
    SELECT team, CAST(date_trunc('week', day) AS DATE) AS week_start, count(DISTINCT player_id) AS players_out, count(*) AS days_lost
    FROM days JOIN squads USING (player_id) GROUP BY 1, 2
), fresh AS (
    SELECT team, CAST(date_trunc('week', injury_date) AS DATE) AS week_start, count(*) AS new_injuries
    FROM (SELECT DISTINCT player_id, injury_date, injury_category FROM events) JOIN squads USING (player_id) GROUP BY 1, 2
)
SELECT l.team, l.week_start, squad_size, players_out, days_lost, coalesce(new_injuries, 0) AS new_injuries,
    1 - days_lost::DOUBLE / (7 * squad_size) AS availability
FROM lost l JOIN sizes s ON l.team IS NOT DISTINCT FROM s.team
LEFT JOIN fresh f ON l.team IS NOT DISTINCT FROM f.team AND l.week_start = f.week_start
