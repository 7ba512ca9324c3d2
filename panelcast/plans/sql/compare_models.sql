-- Backtest leaderboards at five grouping levels in one grouping-sets aggregate.
SELECT CASE grouping(target, horizon, model)
         WHEN 6 THEN 'model' WHEN 5 THEN 'horizon' WHEN 4 THEN 'horizon_model'
         WHEN 0 THEN 'target_horizon_model' ELSE 'all' END AS level,
       target, horizon, model, count(*) AS runs,
       avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std
FROM model_metrics
GROUP BY GROUPING SETS ((model), (horizon), (horizon, model), (target, horizon, model), ())
