-- Stored forecasts against the observations of their target year and of their origin.
WITH c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
           row_number() OVER (PARTITION BY indicator, iso3, year
                              ORDER BY loaded_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
    FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL) WHERE rn = 1
), f AS (SELECT DISTINCT * FROM model_forecasts), j AS (
  SELECT f.target, f.horizon, f.model, o.value AS outcome, g.value AS origin,
         CASE WHEN isnan(f.y_pred) THEN NULL ELSE f.y_pred END AS y_pred, f.lower_ci, f.upper_ci
  FROM f LEFT JOIN c o ON o.indicator = f.target AND o.iso3 = f.iso3 AND o.year = f.year + f.horizon
         LEFT JOIN c g ON g.indicator = f.target AND g.iso3 = f.iso3 AND g.year = f.year
), v AS (SELECT *, outcome IS NOT NULL AND origin IS NOT NULL AND y_pred IS NOT NULL AS ok FROM j), s AS (
  SELECT target, horizon, model, count(*) AS forecasts, count(*) FILTER (ok) AS verified,
         sqrt(avg((outcome - y_pred) ** 2) FILTER (ok)) AS rmse, sqrt(avg((outcome - origin) ** 2) FILTER (ok)) AS naive_rmse,
         avg(CASE WHEN lower_ci <= outcome AND outcome <= upper_ci THEN 1.0 ELSE 0.0 END) FILTER (ok) AS coverage
  FROM v GROUP BY ALL
)
SELECT target, horizon, model, forecasts, verified, rmse, naive_rmse,
       CASE WHEN naive_rmse <> 0 THEN 1 - rmse / naive_rmse END AS skill, coverage
FROM s
