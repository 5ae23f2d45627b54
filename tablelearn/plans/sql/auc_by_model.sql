-- Trapezoid areas under each one-vs-rest ROC and PR curve (consecutive points via lag).
WITH labels AS (
  SELECT task, label, CAST(row_number() OVER (PARTITION BY task ORDER BY label) - 1 AS INTEGER) AS pos
  FROM (SELECT task, y_true AS label FROM class_scores UNION SELECT task, y_pred FROM class_scores)
  WHERE label IS NOT NULL
), s AS (
  SELECT c.task, c.model, c.split, l.label, c.proba[l.pos + 1] AS score, c.y_true = l.label AS positive
  FROM class_scores c JOIN labels l ON c.task = l.task
), d AS (
  SELECT task, model, split, label, score,
         sum(CASE WHEN positive THEN 1 ELSE 0 END) AS p, sum(CASE WHEN positive THEN 0 ELSE 1 END) AS n
  FROM s GROUP BY task, model, split, label, score
), t AS (
  SELECT *, sum(p) OVER w AS cp, sum(n) OVER w AS cn, row_number() OVER w AS pt,
         sum(p) OVER k AS pp, sum(n) OVER k AS nn, count(*) OVER k AS m
  FROM d
  WINDOW w AS (PARTITION BY task, model, split, label ORDER BY score DESC ROWS UNBOUNDED PRECEDING),
         k AS (PARTITION BY task, model, split, label)
), roc AS (
  SELECT task, model, split, label, 0 AS point, 0.0 AS x, 0.0 AS y FROM t WHERE pp > 0 AND nn > 0
  UNION ALL SELECT task, model, split, label, pt, cn / nn, cp / pp FROM t WHERE pp > 0 AND nn > 0
), roc_area AS (
  SELECT task, model, split, label, sum(seg) AS auc_roc FROM (
    SELECT *, (x - lag(x) OVER o) * (y + lag(y) OVER o) / 2 AS seg FROM roc
    WINDOW o AS (PARTITION BY task, model, split, label ORDER BY point)
  ) GROUP BY ALL
), pr AS (
  SELECT task, model, split, label, pt, cp / pp AS r, cp / (cp + cn) AS pr FROM t WHERE pp > 0
), pr_area AS (
  SELECT task, model, split, label, coalesce(sum(seg), 0.0) AS auc_pr FROM (
    SELECT *, (r - lag(r) OVER o) * (pr + lag(pr) OVER o) / 2 AS seg FROM pr
    WINDOW o AS (PARTITION BY task, model, split, label ORDER BY pt)
  ) GROUP BY ALL
), keys AS (SELECT DISTINCT task, model, split, label FROM t),
auc AS (
  SELECT keys.task, keys.model, keys.split, keys.label, coalesce(roc_area.auc_roc, 0.5) AS auc_roc,
         coalesce(pr_area.auc_pr, 0.0) AS auc_pr
  FROM keys LEFT JOIN roc_area USING (task, model, split, label) LEFT JOIN pr_area USING (task, model, split, label)
)
SELECT task, model, split, label, auc_roc, auc_pr FROM auc
