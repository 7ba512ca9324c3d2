-- Share of distinct forecast rows whose actual lies within the stored interval.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts)
SELECT count(*) AS n,
       avg(CASE WHEN lower_ci <= y_true AND y_true <= upper_ci THEN 1.0 ELSE 0.0 END) AS coverage,
       0.95 AS target,
       avg(CASE WHEN lower_ci <= y_true AND y_true <= upper_ci THEN 1.0 ELSE 0.0 END) < 0.90 AS shortfall
FROM f
