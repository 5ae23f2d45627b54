-- Groups of fully identical rows with more than one member.
SELECT listing_id, scraped_at, count(*) AS copies, count(*) - 1 AS surplus
FROM houses
GROUP BY listing_id, agency_id, listed_at, scraped_at, precio, tipo, area, metros_cubiertos, unidades, ambientes, pisos, pileta, lat, lon, edad, descripcion
HAVING count(*) > 1
