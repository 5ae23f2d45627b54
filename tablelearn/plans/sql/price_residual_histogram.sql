-- Density histogram of validation residuals per model in 30 equal-width bins.
WITH r AS (SELECT model, y_true - y_pred AS r FROM price_preds WHERE split = 'val'),
rng AS (
  SELECT model, count(*) AS n,
         CASE WHEN min(r) = max(r) THEN min(r) - 0.5 ELSE min(r) END AS lo,
         CASE WHEN min(r) = max(r) THEN max(r) + 0.5 ELSE max(r) END AS hi
  FROM r GROUP BY model
), c AS (
  SELECT r.model, CAST(least(floor((r.r - lo) * 30 / (hi - lo)), 29) AS INTEGER) AS bin, count(*) AS c
  FROM r JOIN rng USING (model) GROUP BY ALL
), grid AS (SELECT model, n, lo, hi, CAST(range AS INTEGER) AS bin FROM rng, range(0, 30))
SELECT grid.model, grid.bin, lo + bin * (hi - lo) / 30 AS lo, lo + (bin + 1) * (hi - lo) / 30 AS hi,
       coalesce(c.c, 0) AS count, coalesce(c.c, 0) / (n * (hi - lo) / 30) AS density
FROM grid LEFT JOIN c USING (model, bin)
