-- Residual lean per area, flagged when the mean residual exceeds its spread.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts), s AS (SELECT iso3, y_true - y_pred AS r FROM f WHERE y_true IS NOT NULL AND y_pred IS NOT NULL)
SELECT iso3, count(*) AS n, avg(r) AS mean_residual, stddev_samp(r) AS std_residual,
       avg(abs(r)) AS mean_abs_residual, coalesce(abs(avg(r)) > stddev_samp(r), false) AS flagged
FROM s GROUP BY iso3
