-- Train and validation MSE per model and the common range of validation values.
SELECT model,
       avg((y_true - y_pred) ^ 2) FILTER (WHERE split = 'train') AS train_mse,
       avg((y_true - y_pred) ^ 2) FILTER (WHERE split = 'val') AS val_mse,
       least(min(y_true) FILTER (WHERE split = 'val'), min(y_pred) FILTER (WHERE split = 'val')) AS range_lo,
       greatest(max(y_true) FILTER (WHERE split = 'val'), max(y_pred) FILTER (WHERE split = 'val')) AS range_hi
FROM price_preds GROUP BY model
