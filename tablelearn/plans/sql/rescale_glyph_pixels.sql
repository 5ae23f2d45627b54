-- Valid distinct glyph images with pixels divided by 255.
WITH g AS (SELECT DISTINCT * FROM glyphs)
SELECT image_id, label, list_transform(pixels, lambda v: CAST(v / 255.0 AS FLOAT)) AS x
FROM g WHERE CASE WHEN pixels IS NULL THEN 'null_pixels'
       WHEN len(pixels) <> 784 THEN 'wrong_length'
       WHEN len(list_filter(pixels, lambda v: v IS NULL OR isnan(v) OR v < 0 OR v > 255)) > 0 THEN 'out_of_range'
       ELSE 'valid' END = 'valid'
