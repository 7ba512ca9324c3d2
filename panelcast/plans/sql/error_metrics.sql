-- RMSE, MAE, R squared, MAPE and within-10% share of distinct stored forecasts.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts), s AS (SELECT * FROM f WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)
SELECT target, horizon, model, count(*) AS n_test,
       sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       avg(abs(y_true - y_pred)) AS mae,
       CASE WHEN var_pop(y_true) = 0 THEN 0.0
            ELSE 1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) * count(*)) END AS r2,
       coalesce(100.0 * avg(CASE WHEN y_true <> 0 THEN abs((y_true - y_pred) / y_true) END), 0.0) AS mape,
       100.0 * avg(CASE WHEN abs(y_true - y_pred) <= 0.1 * abs(y_true) THEN 1.0 ELSE 0.0 END) AS accuracy_pct
FROM s GROUP BY target, horizon, model
