-- Each player's injuries strictly before the history cutoff, with a clamped proneness.
SELECT player_id,
       count(*) AS prior_injuries,
       CAST(coalesce(sum(days_out), 0) AS BIGINT) AS prior_days,
       coalesce(avg(CAST(days_out AS DOUBLE)), 0.0) AS prior_avg_days,
       least(1.0, greatest(0.0, 0.1::DOUBLE * count(*)
                                + 0.2::DOUBLE * CAST(coalesce(sum(days_out), 0) AS DOUBLE) / 365.0::DOUBLE))
         AS prior_proneness
FROM injury_events
WHERE injury_date < DATE '2023-08-01'
GROUP BY player_id
