-- Macro and support-weighted F1 per task, model and split.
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
)
SELECT task, model, split, avg(f1) AS macro_f1,
       CASE WHEN sum(support) > 0 THEN sum(f1 * support) / sum(support) ELSE 0.0 END AS weighted_f1
FROM f GROUP BY task, model, split
