-- The 15 High and Critical players with the highest risk.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
SELECT player_id, player_name, score AS risk_probability, CASE WHEN score <= 0.7 THEN 'High' ELSE 'Critical' END AS risk_level
FROM s WHERE score > 0.5 ORDER BY score DESC, player_id LIMIT 15
