-- Share of correct predictions per task, model and split.
SELECT task, model, split, count(*) AS n, avg(CASE WHEN y_true = y_pred THEN 1.0 ELSE 0.0 END) AS accuracy
FROM class_scores GROUP BY task, model, split
