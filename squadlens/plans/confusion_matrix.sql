-- Counts by actual and predicted class, zero-filled.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
SELECT a.actual, a.predicted, CAST(count(s.actual) AS BIGINT) AS n
FROM (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(actual, predicted)) a
LEFT JOIN s ON s.actual = a.actual AND s.predicted = a.predicted GROUP BY a.actual, a.predicted
