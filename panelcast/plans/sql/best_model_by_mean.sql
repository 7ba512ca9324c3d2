-- Lowest mean RMSE per target and horizon, and overall; ties to the smaller model name.
WITH m AS (
  SELECT target, horizon, model, avg(rmse) AS mean_rmse FROM model_metrics
  GROUP BY target, horizon, model HAVING avg(rmse) IS NOT NULL
), o AS (
  SELECT model, avg(rmse) AS mean_rmse FROM model_metrics GROUP BY model HAVING avg(rmse) IS NOT NULL
)
SELECT target, horizon, model, mean_rmse FROM (
  SELECT *, row_number() OVER (PARTITION BY target, horizon ORDER BY mean_rmse, model) AS rn FROM m) WHERE rn = 1
UNION ALL
SELECT NULL, NULL, model, mean_rmse FROM (
  SELECT *, row_number() OVER (ORDER BY mean_rmse, model) AS rn FROM o) WHERE rn = 1
