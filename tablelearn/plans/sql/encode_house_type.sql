-- Dummy columns for the normalised type; 'casa' (first in sort order) dropped.
SELECT listing_id, scraped_at,
       coalesce(CAST(lower(regexp_replace(tipo, '^\s+|\s+$', '', 'g')) = 'depto' AS INTEGER), 0) AS tipo_depto,
       coalesce(CAST(lower(regexp_replace(tipo, '^\s+|\s+$', '', 'g')) = 'ph' AS INTEGER), 0) AS tipo_ph
FROM houses
