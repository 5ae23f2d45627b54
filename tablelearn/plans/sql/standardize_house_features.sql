-- Z-scores with mean and population sd of training rows; pileta unscaled.
WITH latest AS (
  SELECT * FROM houses
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1
), v AS (
  SELECT listing_id, CASE WHEN unidades = 'sqft' THEN area * 0.092903 ELSE area END AS area_m2,
         CAST(ambientes AS DOUBLE) AS ambientes, edad, CAST(pileta AS INTEGER) AS pileta, precio,
         ('0x' || substr(md5('42:' || CAST(listing_id AS VARCHAR)), 1, 13))::BIGINT / 4503599627370496.0 AS u
  FROM latest WHERE precio IS NOT NULL AND precio <> 0
), f AS (
  SELECT * REPLACE (coalesce(edad, (SELECT quantile_cont(edad, 0.5) FROM v)) AS edad) FROM v
), r AS (
  SELECT *, row_number() OVER (ORDER BY u, listing_id) - 1 AS rk, count(*) OVER () AS n FROM f
), s AS (
  SELECT *, CASE WHEN rk < floor(0.8 * n) THEN 'train' ELSE 'val' END AS split FROM r
), st AS (
  SELECT avg(area_m2) AS ma, stddev_pop(area_m2) AS sa, avg(ambientes) AS mb, stddev_pop(ambientes) AS sb,
         avg(edad) AS me, stddev_pop(edad) AS se
  FROM s WHERE split = 'train'
)
SELECT listing_id, split,
       (area_m2 - ma) / CASE WHEN sa = 0 THEN 1 ELSE sa END AS area_m2,
       (ambientes - mb) / CASE WHEN sb = 0 THEN 1 ELSE sb END AS ambientes,
       (edad - me) / CASE WHEN se = 0 THEN 1 ELSE se END AS edad,
       pileta
FROM s, st
