-- Count, mean, sample sd, extremes and interpolated quartiles per numeric measure.
SELECT 'precio' AS "column", count(precio) AS count, avg(precio) AS mean,
       CASE WHEN count(precio) >= 2 THEN stddev_samp(precio) END AS sd, CAST(min(precio) AS DOUBLE) AS min,
       quantile_cont(precio, 0.25) AS q25, quantile_cont(precio, 0.5) AS q50, quantile_cont(precio, 0.75) AS q75,
       CAST(max(precio) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'area' AS "column", count(area) AS count, avg(area) AS mean,
       CASE WHEN count(area) >= 2 THEN stddev_samp(area) END AS sd, CAST(min(area) AS DOUBLE) AS min,
       quantile_cont(area, 0.25) AS q25, quantile_cont(area, 0.5) AS q50, quantile_cont(area, 0.75) AS q75,
       CAST(max(area) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'metros_cubiertos' AS "column", count(metros_cubiertos) AS count, avg(metros_cubiertos) AS mean,
       CASE WHEN count(metros_cubiertos) >= 2 THEN stddev_samp(metros_cubiertos) END AS sd, CAST(min(metros_cubiertos) AS DOUBLE) AS min,
       quantile_cont(metros_cubiertos, 0.25) AS q25, quantile_cont(metros_cubiertos, 0.5) AS q50, quantile_cont(metros_cubiertos, 0.75) AS q75,
       CAST(max(metros_cubiertos) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'ambientes' AS "column", count(ambientes) AS count, avg(ambientes) AS mean,
       CASE WHEN count(ambientes) >= 2 THEN stddev_samp(ambientes) END AS sd, CAST(min(ambientes) AS DOUBLE) AS min,
       quantile_cont(ambientes, 0.25) AS q25, quantile_cont(ambientes, 0.5) AS q50, quantile_cont(ambientes, 0.75) AS q75,
       CAST(max(ambientes) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'pisos' AS "column", count(pisos) AS count, avg(pisos) AS mean,
       CASE WHEN count(pisos) >= 2 THEN stddev_samp(pisos) END AS sd, CAST(min(pisos) AS DOUBLE) AS min,
       quantile_cont(pisos, 0.25) AS q25, quantile_cont(pisos, 0.5) AS q50, quantile_cont(pisos, 0.75) AS q75,
       CAST(max(pisos) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'lat' AS "column", count(lat) AS count, avg(lat) AS mean,
       CASE WHEN count(lat) >= 2 THEN stddev_samp(lat) END AS sd, CAST(min(lat) AS DOUBLE) AS min,
       quantile_cont(lat, 0.25) AS q25, quantile_cont(lat, 0.5) AS q50, quantile_cont(lat, 0.75) AS q75,
       CAST(max(lat) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'lon' AS "column", count(lon) AS count, avg(lon) AS mean,
       CASE WHEN count(lon) >= 2 THEN stddev_samp(lon) END AS sd, CAST(min(lon) AS DOUBLE) AS min,
       quantile_cont(lon, 0.25) AS q25, quantile_cont(lon, 0.5) AS q50, quantile_cont(lon, 0.75) AS q75,
       CAST(max(lon) AS DOUBLE) AS max FROM houses
UNION ALL
SELECT 'edad' AS "column", count(edad) AS count, avg(edad) AS mean,
       CASE WHEN count(edad) >= 2 THEN stddev_samp(edad) END AS sd, CAST(min(edad) AS DOUBLE) AS min,
       quantile_cont(edad, 0.25) AS q25, quantile_cont(edad, 0.5) AS q50, quantile_cont(edad, 0.75) AS q75,
       CAST(max(edad) AS DOUBLE) AS max FROM houses
