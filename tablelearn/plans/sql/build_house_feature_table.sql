-- Model-ready row per valid latest listing: units, floors, medians, dummies and zone.
WITH latest AS (
  SELECT * FROM houses
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC) = 1
), v AS (
  SELECT *, lower(regexp_replace(tipo, '^\s+|\s+$', '', 'g')) AS t,
         CASE WHEN unidades = 'sqft' THEN area * 0.092903 ELSE area END AS area_m2
  FROM latest WHERE precio IS NOT NULL AND precio <> 0
), p AS (
  SELECT * REPLACE (CASE WHEN t = 'depto' THEN 1.0 ELSE pisos END AS pisos) FROM v
)
SELECT listing_id, precio, area_m2,
       coalesce(metros_cubiertos, (SELECT quantile_cont(metros_cubiertos, 0.5) FROM p)) AS metros_cubiertos,
       ambientes,
       coalesce(pisos, (SELECT quantile_cont(pisos, 0.5) FROM p)) AS pisos,
       coalesce(edad, (SELECT quantile_cont(edad, 0.5) FROM p)) AS edad,
       CAST(pileta AS INTEGER) AS pileta,
       coalesce(CAST(t = 'depto' AS INTEGER), 0) AS tipo_depto,
       coalesce(CAST(t = 'ph' AS INTEGER), 0) AS tipo_ph,
       CASE WHEN lat > 0 THEN 1 ELSE 0 END AS zona
FROM p
