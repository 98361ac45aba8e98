-- History-based risk for every performance row; the 50 highest scores, ties at the edge kept.
WITH ps AS (
    SELECT p.player_id, p.player_name, p.team, p.age, f.performance_id, f.minutes_played, f.games_played
    FROM squad_players p JOIN squad_performance f USING (player_id)
), ev AS (
    SELECT player_id, max(injury_date) AS last_event_date,
        count(*) FILTER (WHERE injury_date >= DATE '2024-06-30' - INTERVAL 180 DAY) AS recent_180
    FROM injury_events WHERE injury_date <= DATE '2024-06-30' GROUP BY player_id
), rows AS (
    SELECT ps.performance_id, ps.player_id, ps.player_name, ps.team, ps.age,
        ps.minutes_played::DOUBLE / NULLIF(ps.games_played, 0) AS mpg,
        coalesce(s.total_injuries, 0) AS total_injuries,
        coalesce(s.injury_prone_score, 0)::DECIMAL(5,3) AS injury_prone_score,
        coalesce(s.injury_frequency, 0) AS freq,
        CAST(coalesce(DATE '2024-06-30' - ev.last_event_date, 999) AS INTEGER) AS days_since_injury,
        CAST(coalesce(ev.recent_180, 0) AS BIGINT) AS recent_injuries
    FROM ps LEFT JOIN injury_summary_store s USING (player_id) LEFT JOIN ev USING (player_id)
), scored AS (
    SELECT *, CAST(round(0.4 * injury_prone_score
        + CASE WHEN mpg > 85 THEN 0.2 WHEN mpg > 75 THEN 0.1 ELSE 0.05 END
        + CASE WHEN age > 32 THEN 0.15 WHEN age > 29 THEN 0.10 WHEN age > 26 THEN 0.05 ELSE 0.02 END
        + CASE WHEN days_since_injury < 60 THEN 0.25 WHEN days_since_injury < 120 THEN 0.15
               WHEN days_since_injury < 180 THEN 0.10 ELSE 0 END, 3) AS DECIMAL(6,3)) AS risk_score
    FROM rows
), ranked AS (SELECT *, rank() OVER (ORDER BY risk_score DESC) AS rk FROM scored)
SELECT performance_id, player_id, player_name, team, age, mpg, total_injuries, injury_prone_score,
    days_since_injury, recent_injuries, risk_score,
    CASE WHEN risk_score >= 0.7 THEN 'CRITICAL' WHEN risk_score >= 0.5 THEN 'HIGH'
         WHEN risk_score >= 0.3 THEN 'MODERATE' ELSE 'LOW' END AS risk_level,
    CASE WHEN days_since_injury < 60 THEN 'Injured within two months: maximum caution'
         WHEN total_injuries > 5 THEN 'Many injuries: more prevention work'
         WHEN days_since_injury < 90 THEN 'Injured within three months: graduated loading'
         WHEN freq > 2 THEN 'Injured often each season: rotate'
         ELSE 'No special measures' END AS advice
FROM ranked WHERE rk <= 50
