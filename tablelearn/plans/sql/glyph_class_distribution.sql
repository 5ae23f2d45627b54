-- Distinct-image count, share and frequency rank of every class.
WITH g AS (SELECT DISTINCT image_id, label FROM glyphs),
c AS (SELECT label, count(*) AS n FROM g GROUP BY label),
j AS (SELECT k.label, k.symbol, k.kind, CAST(coalesce(c.n, 0) AS BIGINT) AS count
      FROM glyph_classes k LEFT JOIN c ON k.label = c.label)
SELECT label, symbol, kind, count, count / sum(count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY count DESC, label) AS INTEGER) AS rank
FROM j
