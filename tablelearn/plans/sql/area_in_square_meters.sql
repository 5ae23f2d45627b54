-- Plot area in square meters; sqft rows multiplied by 0.092903.
SELECT listing_id, scraped_at,
       CASE WHEN unidades = 'sqft' THEN area * 0.092903 ELSE area END AS area_m2
FROM houses
