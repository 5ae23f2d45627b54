-- MSE, MAE, RMSE and R^2 (0 for a constant target) per model and split.
SELECT model, split, count(*) AS n, avg((y_true - y_pred) ^ 2) AS mse, avg(abs(y_true - y_pred)) AS mae,
       sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       CASE WHEN var_pop(y_true) > 0 THEN 1 - avg((y_true - y_pred) ^ 2) / var_pop(y_true) ELSE 0.0 END AS r2
FROM price_preds WHERE y_true IS NOT NULL AND y_pred IS NOT NULL
GROUP BY model, split
