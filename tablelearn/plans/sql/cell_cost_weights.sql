-- Weight n_major / n_minor on minority rows and 1 elsewhere.
WITH c AS (SELECT Diagnosis AS label, count(*) AS n FROM cells WHERE Diagnosis IS NOT NULL GROUP BY 1),
mm AS (
  SELECT (SELECT label FROM c ORDER BY n, label LIMIT 1) AS minority,
         (SELECT max(n) FROM c) * 1.0 / (SELECT min(n) FROM c) AS ratio
)
SELECT sample_id, Diagnosis, CASE WHEN Diagnosis = minority THEN ratio ELSE 1.0 END AS weight, ratio AS c_ratio
FROM cells, mm
