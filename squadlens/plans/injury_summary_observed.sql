-- Per-player summary of recorded injuries up to 2024-06-30.
WITH g AS (
    SELECT player_id, count(*) AS n, coalesce(sum(days_out), 0) AS days, avg(days_out::DOUBLE) AS avg_days,
        max(injury_date) AS last_injury_date, max(injury_date) - min(injury_date) AS span,
        count(*) FILTER (WHERE injury_category IN ('muscle', 'hamstring', 'calf', 'groin')) AS muscle_injuries,
        count(*) FILTER (WHERE injury_category = 'knee') AS knee_injuries,
        count(*) FILTER (WHERE injury_category = 'ankle') AS ankle_injuries,
        count(*) FILTER (WHERE injury_category = 'back') AS back_injuries
    FROM injury_events WHERE injury_date <= DATE '2024-06-30' GROUP BY player_id
), f AS (
    SELECT *, CASE WHEN span > 0 THEN 365.0::DOUBLE * n / span ELSE n::DOUBLE END AS frequency FROM g
)
SELECT player_id, CAST(n AS INTEGER) AS total_injuries, CAST(days AS INTEGER) AS total_days_injured,
    CAST(round(least(1.0::DOUBLE, 0.3::DOUBLE * n + 0.4::DOUBLE * days / 365.0::DOUBLE + 0.3::DOUBLE * frequency), 3) AS DECIMAL(5,3)) AS injury_prone_score,
    CAST(round(frequency, 2) AS DECIMAL(9,2)) AS injury_frequency,
    CAST(muscle_injuries AS INTEGER) AS muscle_injuries, CAST(knee_injuries AS INTEGER) AS knee_injuries,
    CAST(ankle_injuries AS INTEGER) AS ankle_injuries, CAST(back_injuries AS INTEGER) AS back_injuries,
    last_injury_date, CAST(round(avg_days, 1) AS DECIMAL(5,1)) AS avg_recovery_days, n >= 3 AS chronic_injury_flag
FROM f
