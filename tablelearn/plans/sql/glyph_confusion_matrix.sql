-- Dense 47 x 47 counts per prediction column with class symbols.
WITH long AS (
  SELECT image_id, y_true, 'm0' AS model, pred_m0 AS pred FROM glyph_preds
  UNION ALL SELECT image_id, y_true, 'm1', pred_m1 FROM glyph_preds
  UNION ALL SELECT image_id, y_true, 'm2', pred_m2 FROM glyph_preds
  UNION ALL SELECT image_id, y_true, 'm3', pred_m3 FROM glyph_preds
),
cnt AS (SELECT model, y_true, pred, count(*) AS c FROM long GROUP BY ALL)
SELECT m.model, t.label AS true_label, p.label AS pred_label, t.symbol AS true_symbol, p.symbol AS pred_symbol,
       coalesce(cnt.c, 0) AS count
FROM (SELECT DISTINCT model FROM long) m CROSS JOIN glyph_classes t CROSS JOIN glyph_classes p
LEFT JOIN cnt ON cnt.model = m.model AND cnt.y_true = t.label AND cnt.pred = p.label
