-- Unit-width age bins from 0 to floor(max) + 1, empty bins included.
WITH v AS (SELECT edad FROM houses WHERE edad IS NOT NULL),
     grid AS (SELECT range AS b FROM range(0, (SELECT CAST(floor(max(edad)) AS BIGINT) + 1 FROM v))),
     c AS (SELECT CAST(floor(edad) AS BIGINT) AS b, count(*) AS n FROM v GROUP BY 1)
SELECT CAST(grid.b AS DOUBLE) AS bin_lo, CAST(grid.b + 1 AS DOUBLE) AS bin_hi, coalesce(c.n, 0) AS count
FROM grid LEFT JOIN c ON grid.b = c.b
