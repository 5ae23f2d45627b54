-- Test-split report per task, model and class with macro rows and a rank by macro F1.
WITH labels AS (
  SELECT task, label, CAST(row_number() OVER (PARTITION BY task ORDER BY label) - 1 AS INTEGER) AS pos
  FROM (SELECT task, y_true AS label FROM class_scores UNION SELECT task, y_pred FROM class_scores)
  WHERE label IS NOT NULL
),
cs AS (SELECT * FROM class_scores WHERE split = 'test'),
grp AS (SELECT DISTINCT task, model, split FROM cs),
grid AS (
  SELECT g.task, g.model, g.split, t.label AS true_label, p.label AS pred_label
  FROM grp g JOIN labels t ON g.task = t.task JOIN labels p ON g.task = p.task
), cnt AS (
  SELECT task, model, split, y_true AS true_label, y_pred AS pred_label, count(*) AS c
  FROM cs GROUP BY ALL
), dense AS (
  SELECT grid.*, coalesce(cnt.c, 0) AS count FROM grid LEFT JOIN cnt
  USING (task, model, split, true_label, pred_label)
), pc AS (
  SELECT task, model, split, true_label AS label,
         sum(count) FILTER (WHERE true_label = pred_label) AS tp,
         sum(count) AS rt
  FROM dense GROUP BY task, model, split, true_label
), colt AS (
  SELECT task, model, split, pred_label AS label, sum(count) AS ct FROM dense GROUP BY task, model, split, pred_label
), m AS (
  SELECT pc.task, pc.model, pc.split, pc.label, CAST(tp AS BIGINT) AS tp, CAST(ct - tp AS BIGINT) AS fp,
         CAST(rt - tp AS BIGINT) AS fn, CAST(rt AS BIGINT) AS support,
         CASE WHEN ct > 0 THEN tp / ct ELSE 0.0 END AS precision,
         CASE WHEN rt > 0 THEN tp / rt ELSE 0.0 END AS recall
  FROM pc JOIN colt USING (task, model, split, label)
), f AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM m
),
s AS (
  SELECT c.task, c.model, c.split, l.label, c.proba[l.pos + 1] AS score, c.y_true = l.label AS positive
  FROM cs c JOIN labels l ON c.task = l.task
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
),
per AS (
  SELECT f.task, f.model, CAST(f.label AS VARCHAR) AS class, f.precision, f.recall, f.f1, a.auc_roc, a.auc_pr
  FROM f JOIN auc a USING (task, model, split, label)
), macro AS (
  SELECT task, model, 'macro' AS class, avg(precision) AS precision, avg(recall) AS recall, avg(f1) AS f1,
         avg(auc_roc) AS auc_roc, avg(auc_pr) AS auc_pr
  FROM per GROUP BY task, model
), acc AS (
  SELECT task, model, avg(CASE WHEN y_true = y_pred THEN 1.0 ELSE 0.0 END) AS accuracy FROM cs GROUP BY task, model
), rk AS (
  SELECT task, model, CAST(rank() OVER (PARTITION BY task ORDER BY f1 DESC, model) AS INTEGER) AS model_rank FROM macro
)
SELECT u.task, u.model, u.class, u.precision, u.recall, u.f1, u.auc_roc, u.auc_pr, acc.accuracy, rk.model_rank
FROM (SELECT * FROM per UNION ALL SELECT * FROM macro) u JOIN acc USING (task, model) JOIN rk USING (task, model)
