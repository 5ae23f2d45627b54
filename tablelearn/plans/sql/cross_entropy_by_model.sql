-- Mean -ln(p_true + 1e-9) per task, model and split.
WITH labels AS (
  SELECT task, label, CAST(row_number() OVER (PARTITION BY task ORDER BY label) - 1 AS INTEGER) AS pos
  FROM (SELECT task, y_true AS label FROM class_scores UNION SELECT task, y_pred FROM class_scores)
  WHERE label IS NOT NULL
)
SELECT c.task, c.model, c.split, count(*) AS n, avg(-ln(c.proba[l.pos + 1] + 1e-9)) AS cross_entropy
FROM class_scores c JOIN labels l ON c.task = l.task AND c.y_true = l.label
GROUP BY c.task, c.model, c.split
