-- Five contiguous folds of the training listings in (u, id) order; the first m % 5 folds hold one more row.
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
), t AS (
  SELECT listing_id, rk, count(*) OVER () AS m FROM s WHERE split = 'train'
), k AS (
  SELECT listing_id, rk, m, m // 5 AS q, m % 5 AS rem FROM t
)
SELECT listing_id,
       CAST(CASE WHEN rk < rem * (q + 1) THEN rk // (q + 1) ELSE rem + (rk - rem * (q + 1)) // q END AS INTEGER) AS fold
FROM k
