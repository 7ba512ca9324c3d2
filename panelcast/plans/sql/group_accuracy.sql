-- Error of distinct stored forecasts per area.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts), s AS (SELECT * FROM f WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)
SELECT iso3, count(*) AS n, avg(abs(y_true - y_pred)) AS mae, sqrt(avg((y_true - y_pred) ^ 2)) AS rmse,
       CASE WHEN var_pop(y_true) = 0 THEN 0.0
            ELSE 1 - sum((y_true - y_pred) ^ 2) / (var_pop(y_true) * count(*)) END AS r2
FROM s GROUP BY iso3
