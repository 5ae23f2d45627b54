-- Dense true-by-predicted counts per task, model and split.
WITH labels AS (
  SELECT task, label, CAST(row_number() OVER (PARTITION BY task ORDER BY label) - 1 AS INTEGER) AS pos
  FROM (SELECT task, y_true AS label FROM class_scores UNION SELECT task, y_pred FROM class_scores)
  WHERE label IS NOT NULL
), grp AS (SELECT DISTINCT task, model, split FROM class_scores),
grid AS (
  SELECT g.task, g.model, g.split, t.label AS true_label, p.label AS pred_label
  FROM grp g JOIN labels t ON g.task = t.task JOIN labels p ON g.task = p.task
), cnt AS (
  SELECT task, model, split, y_true AS true_label, y_pred AS pred_label, count(*) AS c
  FROM class_scores GROUP BY ALL
), dense AS (
  SELECT grid.*, coalesce(cnt.c, 0) AS count FROM grid LEFT JOIN cnt
  USING (task, model, split, true_label, pred_label)
)
SELECT task, model, split, true_label, pred_label, count FROM dense
