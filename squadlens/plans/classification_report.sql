-- Precision, recall, F1 and support per class with macro, weighted and accuracy rows.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
, m AS (
    SELECT count(*) FILTER (WHERE actual = 1 AND predicted = 1) AS tp, count(*) FILTER (WHERE actual = 0 AND predicted = 1) AS fp,
        count(*) FILTER (WHERE actual = 1 AND predicted = 0) AS fn, count(*) FILTER (WHERE actual = 0 AND predicted = 0) AS tn
    FROM s
), r AS (
    SELECT *, coalesce(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS p1, coalesce(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS r1,
        coalesce(tn::DOUBLE / NULLIF(tn + fn, 0), 0) AS p0, coalesce(tn::DOUBLE / NULLIF(tn + fp, 0), 0) AS r0,
        tp + fn AS s1, tn + fp AS s0, tp + fp + fn + tn AS total
    FROM m
), f AS (
    SELECT *, coalesce(2 * p1 * r1 / NULLIF(p1 + r1, 0), 0) AS f1_1, coalesce(2 * p0 * r0 / NULLIF(p0 + r0, 0), 0) AS f1_0,
        coalesce((tp + tn)::DOUBLE / NULLIF(total, 0), 0) AS acc
    FROM r
)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f1_0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1_1, s1 FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / NULLIF(total, 0), 0), coalesce((r0 * s0 + r1 * s1) / NULLIF(total, 0), 0),
    coalesce((f1_0 * s0 + f1_1 * s1) / NULLIF(total, 0), 0), total FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, total FROM f
