-- Distinct stored forecast rows, mean prediction and mean actual per target, horizon and model.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts)
SELECT target, horizon, model, count(*) AS rows, avg(y_pred) AS mean_pred, avg(y_true) AS mean_true
FROM f GROUP BY target, horizon, model
