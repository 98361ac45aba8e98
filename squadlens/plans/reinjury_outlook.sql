WITH absences AS (
    SELECT player_id, injury_category, injury_date AS first_day,
           greatest(injury_date, coalesce(return_date, injury_date + days_out - 1, injury_date)) AS last_day
    FROM injury_events
    WHERE injury_date <= DATE '2024-06-30'
), starts AS (
    SELECT player_id, first_day, min(injury_category) AS injury_category
    FROM absences a
    WHERE NOT EXISTS (
        SELECT 1 FROM absences b
        WHERE b.player_id = a.player_id AND b.first_day < a.first_day AND b.last_day >= a.first_day - 1)
    GROUP BY player_id, first_day
), ordered AS (
    SELECT *, lead(first_day) OVER w AS next_day, lead(injury_category) OVER w AS next_category
    FROM starts
    WINDOW w AS (PARTITION BY player_id ORDER BY first_day)
), episodes AS (
    SELECT o.player_id, o.first_day, o.injury_category, o.next_day, o.next_category, max(a.last_day) AS last_day
    FROM ordered o JOIN absences a
      ON a.player_id = o.player_id AND a.first_day >= o.first_day
     AND (o.next_day IS NULL OR a.first_day < o.next_day)
    GROUP BY ALL
), followed AS (
    SELECT injury_category AS category, next_category, next_day IS NOT NULL AS again,
           coalesce(next_day, DATE '2024-06-30') - last_day AS free_days
    FROM episodes
    WHERE last_day < DATE '2024-06-30'
), scoped AS (
    SELECT category AS scope, * FROM followed
    UNION ALL
    SELECT NULL, * FROM followed
), steps AS (
    SELECT e.scope, e.free_days, 1 - e.n / (
        SELECT count(*) FROM scoped r WHERE r.scope IS NOT DISTINCT FROM e.scope AND r.free_days >= e.free_days) AS free
    FROM (SELECT scope, free_days, count(*) AS n FROM scoped WHERE again GROUP BY ALL) e
)
SELECT s.scope AS injury_category, h.days::INT AS days, count(*) AS episodes,
       count(*) FILTER (again AND free_days <= h.days) AS reinjured,
       count(*) FILTER (again AND free_days <= h.days AND category = next_category) AS recurred,
       coalesce((SELECT product(free) FROM steps t
                 WHERE t.scope IS NOT DISTINCT FROM s.scope AND t.free_days <= h.days), 1) AS injury_free
FROM scoped s CROSS JOIN (VALUES (60), (90), (120), (180)) h(days)
GROUP BY s.scope, h.days
