-- Log, square, root, interaction, ratio and zone features per row.
WITH h AS (
  SELECT *, CASE WHEN unidades = 'sqft' THEN area * 0.092903 ELSE area END AS a, metros_cubiertos AS m
  FROM houses
)
SELECT listing_id, scraped_at,
       ln(1 + a) AS log_area,
       ln(1 + m) AS log_metros_cubiertos,
       a * a AS area_squared,
       edad * edad AS edad_squared,
       CAST(ambientes * ambientes AS DOUBLE) AS ambientes_squared,
       sqrt(a) AS sqrt_area,
       sqrt(m) AS sqrt_metros_cubiertos,
       pisos * ambientes AS pisos_x_ambientes,
       edad * m AS edad_x_metros,
       m / (a + 1e-6) AS relacion_cubiertos,
       m / (ambientes + 1e-6) AS m2_por_ambiente,
       pisos / (a + 1e-6) AS densidad_construccion,
       CASE WHEN lat > 0 THEN 1 ELSE 0 END AS zona,
       (CASE WHEN lat > 0 THEN 1 ELSE 0 END) * m AS zona_x_metros
FROM h
