-- Injury capture at or above the 90th to 50th score percentiles.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
, cuts AS (
    SELECT 90 AS percentile, (SELECT quantile_cont(score, 0.9) FROM s) AS cut
    UNION ALL SELECT 80, (SELECT quantile_cont(score, 0.8) FROM s)
    UNION ALL SELECT 70, (SELECT quantile_cont(score, 0.7) FROM s)
    UNION ALL SELECT 60, (SELECT quantile_cont(score, 0.6) FROM s)
    UNION ALL SELECT 50, (SELECT quantile_cont(score, 0.5) FROM s)
), allinj AS (SELECT sum(actual) AS total FROM s)
SELECT CAST(percentile AS INTEGER) AS percentile, cut, count(s.score) AS players, CAST(coalesce(sum(s.actual), 0) AS BIGINT) AS injuries,
    coalesce(sum(s.actual), 0)::DOUBLE / NULLIF(count(s.score), 0) AS injury_rate,
    coalesce(coalesce(sum(s.actual), 0)::DOUBLE / NULLIF((SELECT total FROM allinj), 0), 0) AS capture
FROM cuts LEFT JOIN s ON s.score >= cuts.cut GROUP BY percentile, cut
