-- Accuracy and macro F1 over the 47 glyph classes per prediction column.
WITH long AS (
  SELECT image_id, y_true, 'm0' AS model, pred_m0 AS pred FROM glyph_preds
  UNION ALL SELECT image_id, y_true, 'm1', pred_m1 FROM glyph_preds
  UNION ALL SELECT image_id, y_true, 'm2', pred_m2 FROM glyph_preds
  UNION ALL SELECT image_id, y_true, 'm3', pred_m3 FROM glyph_preds
),
per AS (
  SELECT m.model, g.label,
         count(*) FILTER (WHERE l.y_true = g.label AND l.pred = g.label) AS tp,
         count(*) FILTER (WHERE l.pred = g.label) AS np,
         count(*) FILTER (WHERE l.y_true = g.label) AS nt
  FROM (SELECT DISTINCT model FROM long) m CROSS JOIN glyph_classes g
  LEFT JOIN long l ON l.model = m.model AND (l.pred = g.label OR l.y_true = g.label)
  GROUP BY m.model, g.label
), f AS (
  SELECT model, label,
         CASE WHEN np > 0 THEN tp / np ELSE 0.0 END AS p, CASE WHEN nt > 0 THEN tp / nt ELSE 0.0 END AS r
  FROM per
), f1 AS (SELECT model, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0.0 END AS f1 FROM f)
SELECT a.model, a.n, a.accuracy, m.macro_f1
FROM (SELECT model, count(*) AS n, avg(CASE WHEN pred = y_true THEN 1.0 ELSE 0.0 END) AS accuracy FROM long GROUP BY model) a
JOIN (SELECT model, avg(f1) AS macro_f1 FROM f1 GROUP BY model) m USING (model)
