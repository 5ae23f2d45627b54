WITH scrapes AS (
    SELECT DISTINCT listing_id, scraped_at, precio FROM houses WHERE precio IS NOT NULL AND NOT isnan(precio) AND precio <> 0),
marked AS (
    SELECT *, CASE WHEN lag(precio) OVER w = precio THEN 0 ELSE 1 END AS starts FROM scrapes
    WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_at)),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY listing_id ORDER BY scraped_at) AS period FROM marked),
periods AS (
    SELECT listing_id, period, min(scraped_at) AS valid_from, min(precio) AS precio, count(*) AS n_scrapes
    FROM numbered GROUP BY listing_id, period)
SELECT listing_id, valid_from, lead(valid_from) OVER w AS valid_to, precio, n_scrapes, precio / lag(precio) OVER w - 1 AS change
FROM periods WINDOW w AS (PARTITION BY listing_id ORDER BY period)
