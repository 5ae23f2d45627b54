-- Minority (ties to smaller) and majority (ties to larger) class with class-size statistics.
WITH c AS (SELECT Diagnosis AS label, count(*) AS n FROM cells WHERE Diagnosis IS NOT NULL GROUP BY 1)
SELECT (SELECT label FROM c ORDER BY n, label LIMIT 1) AS minority_label,
       (SELECT label FROM c ORDER BY n DESC, label DESC LIMIT 1) AS majority_label,
       count(*) AS n_classes, min(n) AS min_size, avg(n) AS mean_size, max(n) AS max_size
FROM c
