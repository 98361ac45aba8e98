-- Players with two or more muscle-group injuries in 22/23 and 23/24; the top 20.
WITH ev AS (
    SELECT e.*, p.player_name AS pname
    FROM injury_events e JOIN squad_players p USING (player_id)
    WHERE injury_category IN ('muscle', 'hamstring', 'calf', 'groin')
      AND (CASE WHEN regexp_matches(trim(e.season), '^\d{4}[/-]\d{2}$')
                THEN substr(trim(e.season), 3, 2) || '/' || substr(trim(e.season), 6, 2) ELSE trim(e.season) END)
          IN ('22/23', '23/24')
), g AS (
    SELECT player_id, any_value(pname) AS player_name, count(*) AS n, CAST(sum(days_out) AS BIGINT) AS total_days,
        avg(days_out::DOUBLE) AS mean_days, min(injury_date) AS first_date, max(injury_date) AS last_date,
        string_agg(injury_type, ' → ' ORDER BY injury_date, injury_id) AS history
    FROM ev GROUP BY player_id HAVING count(*) >= 2
)
SELECT player_id, player_name, n, total_days, first_date, last_date,
    CAST(last_date - first_date AS INTEGER) AS span_days, (last_date - first_date)::DOUBLE / (n - 1) AS avg_gap_days,
    CASE WHEN n >= 3 THEN 'chronic' WHEN mean_days > 30 THEN 'severe' ELSE 'recurring' END AS pattern, history
FROM g ORDER BY n DESC, total_days DESC NULLS LAST, player_id LIMIT 20
