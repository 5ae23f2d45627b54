-- Missing ages filled with the interpolated median of all present ages.
SELECT listing_id, scraped_at,
       coalesce(edad, (SELECT quantile_cont(edad, 0.5) FROM houses)) AS edad_filled,
       edad IS NULL AS edad_was_null
FROM houses
