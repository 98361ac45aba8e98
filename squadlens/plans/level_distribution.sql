-- Count and share per risk level with the High plus Critical share.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
SELECT CASE WHEN score <= 0.3 THEN 'Low' WHEN score <= 0.5 THEN 'Moderate' WHEN score <= 0.7 THEN 'High' ELSE 'Critical' END AS risk_level,
    count(*) AS n, count(*)::DOUBLE / (SELECT count(*) FROM s) AS share,
    (SELECT count(*) FILTER (WHERE score > 0.5) FROM s)::DOUBLE / (SELECT count(*) FROM s) AS high_share
FROM s GROUP BY 1
