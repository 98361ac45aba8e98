-- Players injured before 2023-08-01, in season 23/24, and in both.
WITH f AS (
    SELECT player_id, bool_or(injury_date < DATE '2023-08-01') AS before,
        bool_or((CASE WHEN regexp_matches(trim(season), '^\d{4}[/-]\d{2}$')
                      THEN substr(trim(season), 3, 2) || '/' || substr(trim(season), 6, 2) ELSE trim(season) END) = '23/24') AS ins
    FROM injury_events GROUP BY player_id
)
SELECT count(*) FILTER (WHERE before) AS before_players, count(*) FILTER (WHERE ins) AS season_players,
    count(*) FILTER (WHERE before AND ins) AS both
FROM f
