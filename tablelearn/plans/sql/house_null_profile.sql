-- Type, present and missing counts of every column of houses.
SELECT * FROM (VALUES
  ('listing_id', 'bigint', (SELECT count(listing_id) FROM houses), (SELECT count(*) - count(listing_id) FROM houses)),
  ('agency_id', 'bigint', (SELECT count(agency_id) FROM houses), (SELECT count(*) - count(agency_id) FROM houses)),
  ('listed_at', 'timestamp_ntz', (SELECT count(listed_at) FROM houses), (SELECT count(*) - count(listed_at) FROM houses)),
  ('scraped_at', 'timestamp_ntz', (SELECT count(scraped_at) FROM houses), (SELECT count(*) - count(scraped_at) FROM houses)),
  ('precio', 'double', (SELECT count(precio) FROM houses), (SELECT count(*) - count(precio) FROM houses)),
  ('tipo', 'string', (SELECT count(tipo) FROM houses), (SELECT count(*) - count(tipo) FROM houses)),
  ('area', 'double', (SELECT count(area) FROM houses), (SELECT count(*) - count(area) FROM houses)),
  ('metros_cubiertos', 'double', (SELECT count(metros_cubiertos) FROM houses), (SELECT count(*) - count(metros_cubiertos) FROM houses)),
  ('unidades', 'string', (SELECT count(unidades) FROM houses), (SELECT count(*) - count(unidades) FROM houses)),
  ('ambientes', 'int', (SELECT count(ambientes) FROM houses), (SELECT count(*) - count(ambientes) FROM houses)),
  ('pisos', 'double', (SELECT count(pisos) FROM houses), (SELECT count(*) - count(pisos) FROM houses)),
  ('pileta', 'boolean', (SELECT count(pileta) FROM houses), (SELECT count(*) - count(pileta) FROM houses)),
  ('lat', 'double', (SELECT count(lat) FROM houses), (SELECT count(*) - count(lat) FROM houses)),
  ('lon', 'double', (SELECT count(lon) FROM houses), (SELECT count(*) - count(lon) FROM houses)),
  ('edad', 'double', (SELECT count(edad) FROM houses), (SELECT count(*) - count(edad) FROM houses)),
  ('descripcion', 'string', (SELECT count(descripcion) FROM houses), (SELECT count(*) - count(descripcion) FROM houses))
) AS t("column", data_type, present, missing)
