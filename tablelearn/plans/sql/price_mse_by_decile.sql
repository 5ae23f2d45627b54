-- Validation MSE per model within pooled deciles of the actual price, bins closed at both ends.
WITH v AS (SELECT * FROM price_preds WHERE split = 'val'),
q AS (SELECT quantile_cont(y_true, [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS e FROM v),
edges AS (
  SELECT CAST(range AS INTEGER) AS bin, e[range + 1] AS lo, e[range + 2] AS hi FROM q, range(0, 10)
), grid AS (SELECT DISTINCT model, bin, lo, hi FROM v, edges)
SELECT g.model, g.bin, g.lo, g.hi, count(v.y_true) AS n, avg((v.y_true - v.y_pred) ^ 2) AS mse
FROM grid g LEFT JOIN v ON v.model = g.model AND v.y_true >= g.lo AND v.y_true <= g.hi
GROUP BY g.model, g.bin, g.lo, g.hi
