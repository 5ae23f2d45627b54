-- Precision-recall points per distinct score, no anchor; a single (0, 1) point without positives.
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
)
SELECT task, model, split, label, CAST(pt - 1 AS INTEGER) AS point, score AS threshold, cp / pp AS recall,
       cp / (cp + cn) AS precision
FROM t WHERE pp > 0
UNION ALL
SELECT DISTINCT task, model, split, label, 0, NULL, 0.0, 1.0 FROM t WHERE pp = 0
