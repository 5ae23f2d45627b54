-- 47-wide indicator vector of each distinct image's label.
WITH g AS (SELECT DISTINCT image_id, label FROM glyphs)
SELECT image_id, label,
  CAST(list_transform(range(47), lambda i: CASE WHEN label = i THEN 1 ELSE 0 END) AS INTEGER[]) AS one_hot
FROM g
