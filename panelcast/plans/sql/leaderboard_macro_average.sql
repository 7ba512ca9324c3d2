-- Per target and horizon, the mean over models of each model's RMSE and MAE statistics.
WITH m AS (
  SELECT target, horizon, model, avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std,
         avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std
  FROM model_metrics GROUP BY target, horizon, model
)
SELECT target, horizon, count(*) AS models, avg(rmse_mean) AS rmse_mean, avg(rmse_std) AS rmse_std,
       avg(mae_mean) AS mae_mean, avg(mae_std) AS mae_std
FROM m GROUP BY target, horizon
