-- The 23/24 season's injuries in one row, with counts by category and severity.
WITH ev AS (
    SELECT * FROM injury_events
    WHERE (CASE WHEN regexp_matches(trim(season), '^\d{4}[/-]\d{2}$')
                THEN substr(trim(season), 3, 2) || '/' || substr(trim(season), 6, 2) ELSE trim(season) END) = '23/24'
), c AS (SELECT coalesce(injury_category, 'unknown') AS k, count(*) AS v FROM ev GROUP BY 1),
   s AS (SELECT coalesce(severity, 'unknown') AS k, count(*) AS v FROM ev GROUP BY 1)
SELECT (SELECT count(*) FROM ev) AS injuries, (SELECT count(DISTINCT player_id) FROM ev) AS players,
    (SELECT min(injury_date) FROM ev) AS first_date, (SELECT max(injury_date) FROM ev) AS last_date,
    (SELECT map_from_entries(list((k, v))) FROM c) AS by_category,
    (SELECT map_from_entries(list((k, v))) FROM s) AS by_severity
