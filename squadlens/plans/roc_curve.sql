-- ROC points at every distinct score, plus the origin at +infinity.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
, t AS (SELECT count(*) FILTER (WHERE actual = 1) AS P, count(*) FILTER (WHERE actual = 0) AS N FROM s)
SELECT 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT d.score, coalesce((SELECT count(*) FROM s WHERE actual = 0 AND s.score >= d.score)::DOUBLE / NULLIF(t.N, 0), 0),
    coalesce((SELECT count(*) FROM s WHERE actual = 1 AND s.score >= d.score)::DOUBLE / NULLIF(t.P, 0), 0)
FROM (SELECT DISTINCT score FROM s) d, t
