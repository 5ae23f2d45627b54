-- Count and share per diagnosis; the positive class 1.0 appears even with no rows.
WITH c AS (
  SELECT Diagnosis AS label, count(*) AS count FROM cells WHERE Diagnosis IS NOT NULL GROUP BY 1
), a AS (
  SELECT * FROM c
  UNION ALL
  SELECT 1.0, 0 WHERE NOT EXISTS (SELECT 1 FROM c WHERE label = 1.0)
)
SELECT label, count, count / (SELECT sum(count) FROM a) AS share FROM a
