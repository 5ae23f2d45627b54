-- Floors forced to 1 for apartments, whatever the case and surrounding spaces of the type.
SELECT listing_id, scraped_at, tipo,
       CASE WHEN lower(regexp_replace(tipo, '^\s+|\s+$', '', 'g')) = 'depto' THEN 1.0 ELSE pisos END AS pisos
FROM houses
