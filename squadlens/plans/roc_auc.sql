-- Area under the ROC curve as the pairwise win rate of positives over negatives.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
, pos AS (SELECT score FROM s WHERE actual = 1), neg AS (SELECT score FROM s WHERE actual = 0),
a AS (
    SELECT CASE WHEN (SELECT count(*) FROM pos) > 0 AND (SELECT count(*) FROM neg) > 0 THEN
        (SELECT sum(CASE WHEN pos.score > neg.score THEN 1.0 WHEN pos.score = neg.score THEN 0.5 ELSE 0.0 END) FROM pos, neg)::DOUBLE
        / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg))::DOUBLE END AS auc
)
SELECT auc, CASE WHEN auc IS NULL THEN NULL WHEN auc >= 0.75 THEN 'excellent' WHEN auc >= 0.65 THEN 'good'
    WHEN auc >= 0.55 THEN 'fair' ELSE 'poor' END AS grade FROM a
