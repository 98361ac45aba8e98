-- Precision and recall at every distinct score threshold.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
, t AS (SELECT count(*) FILTER (WHERE actual = 1) AS P FROM s)
SELECT d.score AS threshold,
    (SELECT count(*) FROM s WHERE actual = 1 AND s.score >= d.score)::DOUBLE / (SELECT count(*) FROM s WHERE s.score >= d.score) AS precision,
    coalesce((SELECT count(*) FROM s WHERE actual = 1 AND s.score >= d.score)::DOUBLE / NULLIF(t.P, 0), 0) AS recall
FROM (SELECT DISTINCT score FROM s) d, t
