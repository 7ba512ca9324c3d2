-- Gap between the highest and lowest per-area rate of predictions above 0.5.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts), g AS (SELECT iso3, avg(CASE WHEN y_pred > 0.5 THEN 1.0 ELSE 0.0 END) AS rate FROM f GROUP BY iso3)
SELECT count(*) AS groups, CASE WHEN count(*) < 2 THEN 0.0 ELSE max(rate) - min(rate) END AS demographic_parity FROM g
