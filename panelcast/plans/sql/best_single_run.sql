-- The single lowest-RMSE backtest row per target and horizon.
SELECT target, horizon, model, train_end_year, test_year, rmse, mae FROM (
  SELECT *, row_number() OVER (PARTITION BY target, horizon
                               ORDER BY rmse, model, train_end_year, test_year, mae) AS rn
  FROM model_metrics WHERE rmse IS NOT NULL) WHERE rn = 1
