-- Exact 80/10/10 split of distinct images ordered by the md5 uniform of image_id.
WITH g AS (SELECT DISTINCT image_id FROM glyphs),
r AS (
  SELECT image_id,
         row_number() OVER (ORDER BY ('0x' || substr(md5('42:' || CAST(image_id AS VARCHAR)), 1, 13))::BIGINT, image_id) - 1 AS rk,
         count(*) OVER () AS n
  FROM g
)
SELECT image_id,
       CASE WHEN rk < floor(0.8 * n) THEN 'train'
            WHEN rk < floor(0.8 * n) + floor(0.1 * n) THEN 'val' ELSE 'test' END AS split
FROM r
