-- Injury counts, shares and recovery spread per position and category for the 22/23 and 23/24 seasons.
WITH ev AS (
    SELECT e.*, p.position,
        CASE WHEN regexp_matches(trim(e.season), '^\d{4}[/-]\d{2}$')
             THEN substr(trim(e.season), 3, 2) || '/' || substr(trim(e.season), 6, 2) ELSE trim(e.season) END AS s
    FROM injury_events e JOIN squad_players p USING (player_id)
), g AS (
    SELECT position, injury_category, count(*) AS injuries, avg(days_out::DOUBLE) AS avg_days,
        min(days_out) AS min_days, max(days_out) AS max_days, stddev_samp(days_out::DOUBLE) AS std_days
    FROM ev WHERE s IN ('22/23', '23/24') GROUP BY position, injury_category
), t AS (SELECT position, sum(injuries) AS total FROM g GROUP BY position)
SELECT g.position, injury_category, injuries, round(100.0::DOUBLE * injuries / total, 2) AS share_pct,
    avg_days, min_days, max_days, std_days,
    CASE WHEN avg_days > 30 THEN 'Severe' WHEN avg_days > 14 THEN 'Moderate' ELSE 'Minor' END AS typical_severity
FROM g JOIN t ON g.position IS NOT DISTINCT FROM t.position
WHERE injuries >= 5
