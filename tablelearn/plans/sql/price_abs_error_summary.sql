-- Box statistics and mean of absolute validation error per model.
WITH e AS (SELECT model, abs(y_true - y_pred) AS e FROM price_preds WHERE split = 'val'),
q AS (
  SELECT model, count(*) AS n, avg(e) AS mean, quantile_cont(e, 0.25) AS q1, quantile_cont(e, 0.5) AS median,
         quantile_cont(e, 0.75) AS q3
  FROM e GROUP BY model
)
SELECT q.model, n, mean, q1, median, q3,
       min(e) FILTER (WHERE e >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(e) FILTER (WHERE e <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE e < q1 - 1.5 * (q3 - q1) OR e > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN e USING (model) GROUP BY q.model, n, mean, q1, median, q3
