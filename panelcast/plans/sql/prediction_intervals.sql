-- Normal 95% intervals from the population spread of residuals per target, horizon and model.
WITH f AS (SELECT DISTINCT iso3, year, target, horizon, y_true, y_pred, lower_ci, upper_ci, model FROM model_forecasts),
s AS (
  SELECT target, horizon, model, stddev_pop(y_true - y_pred) AS sigma
  FROM f WHERE y_true IS NOT NULL AND y_pred IS NOT NULL GROUP BY target, horizon, model
)
SELECT f.iso3, f.year, f.target, f.horizon, f.model, f.y_pred,
       f.y_pred - 1.959963984540054 * s.sigma AS lower,
       f.y_pred + 1.959963984540054 * s.sigma AS upper,
       CASE WHEN f.y_pred IS NOT NULL THEN 2 * 1.959963984540054 * s.sigma END AS ci_width
FROM f LEFT JOIN s USING (target, horizon, model)
