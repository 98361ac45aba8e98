-- Thirty equal-width bins of predicted risk with the mean.
WITH s AS (SELECT *, risk_probability::DOUBLE AS score, injured::INTEGER AS actual,
    CASE WHEN risk_probability > 0.5 THEN 1 ELSE 0 END AS predicted FROM model_scores)
, st AS (SELECT min(score) AS lo_all, max(score) AS hi_all, avg(score) AS mean, (max(score) - min(score)) / 30.0::DOUBLE AS width FROM s),
b AS (SELECT CASE WHEN width > 0 THEN least(CAST(floor((score - lo_all) / width) AS INTEGER) + 1, 30) ELSE 1 END AS bin, count(*) AS n
      FROM s, st GROUP BY 1),
r AS (SELECT CAST(i AS INTEGER) AS bin FROM range(1, 31) t(i))
SELECT r.bin, lo_all + (r.bin - 1) * width AS lo, lo_all + r.bin * width AS hi, CAST(coalesce(b.n, 0) AS BIGINT) AS n, mean
FROM r CROSS JOIN st LEFT JOIN b ON b.bin = r.bin WHERE r.bin <= CASE WHEN width > 0 THEN 30 ELSE 1 END
