-- Counts per category and diagnosis, every seen pair including zeros.
SELECT 'CellType' AS feature, k.category, d.Diagnosis, count(x.sample_id) AS count
FROM (SELECT DISTINCT CellType AS category FROM cells WHERE CellType IS NOT NULL AND Diagnosis IS NOT NULL) k
CROSS JOIN (SELECT DISTINCT Diagnosis FROM cells WHERE CellType IS NOT NULL AND Diagnosis IS NOT NULL) d
LEFT JOIN cells x ON x.CellType = k.category AND x.Diagnosis = d.Diagnosis
GROUP BY k.category, d.Diagnosis
UNION ALL
SELECT 'GeneticMutation' AS feature, k.category, d.Diagnosis, count(x.sample_id) AS count
FROM (SELECT DISTINCT GeneticMutation AS category FROM cells WHERE GeneticMutation IS NOT NULL AND Diagnosis IS NOT NULL) k
CROSS JOIN (SELECT DISTINCT Diagnosis FROM cells WHERE GeneticMutation IS NOT NULL AND Diagnosis IS NOT NULL) d
LEFT JOIN cells x ON x.GeneticMutation = k.category AND x.Diagnosis = d.Diagnosis
GROUP BY k.category, d.Diagnosis
