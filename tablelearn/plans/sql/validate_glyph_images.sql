-- Status and array length of each distinct glyph image.
WITH g AS (SELECT DISTINCT * FROM glyphs)
SELECT image_id, label,
  CASE WHEN pixels IS NULL THEN 'null_pixels'
       WHEN len(pixels) <> 784 THEN 'wrong_length'
       WHEN len(list_filter(pixels, lambda v: v IS NULL OR isnan(v) OR v < 0 OR v > 255)) > 0 THEN 'out_of_range'
       ELSE 'valid' END AS status,
  CAST(len(pixels) AS INTEGER) AS n_values
FROM g
