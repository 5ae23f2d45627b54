-- Missing categories filled with the most frequent value, smallest on ties.
WITH ct AS (
  SELECT CellType AS v FROM cells WHERE CellType IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1
), gm AS (
  SELECT GeneticMutation AS v FROM cells WHERE GeneticMutation IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, v LIMIT 1
)
SELECT sample_id, coalesce(CellType, (SELECT v FROM ct)) AS CellType,
       coalesce(GeneticMutation, (SELECT v FROM gm)) AS GeneticMutation
FROM cells
