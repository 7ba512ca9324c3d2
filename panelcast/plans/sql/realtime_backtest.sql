-- Simple forecasts from what was delivered before each cutoff year, and from what is known today.
WITH o AS (
  SELECT indicator AS target, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL AND indicator IN (
    'unemployment_rate','labor_force_participation','gdp_per_capita','services_employment_share',
    'industry_employment_share','agriculture_employment_share','wage_employees','vulnerable_employment')
), cut AS (SELECT unnest(range(2000, 2025))::INT AS cutoff_year), d AS (
  SELECT 'then' AS view, cutoff_year, o.* FROM o, cut WHERE year < cutoff_year AND loaded_at < make_timestamp(cutoff_year, 1, 1, 0, 0, 0)
  UNION ALL SELECT 'today', cutoff_year, o.* FROM o, cut WHERE year < cutoff_year
), w AS (
  SELECT view, target, iso3, cutoff_year, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY view, cutoff_year, target, iso3, year ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM d) WHERE rn = 1 AND value IS NOT NULL
), s AS (
  SELECT view, target, iso3, cutoff_year, count(*) AS n, arg_max(value, year) AS last, arg_min(value, year) AS first,
         max(year) AS last_year, list_avg(list(value ORDER BY year DESC)[1:5]) AS recent
  FROM w GROUP BY ALL
), f AS (
  SELECT view, target, iso3, cutoff_year, horizon, method,
         CASE WHEN method = 'drift' AND n >= 2 THEN last + (cutoff_year + horizon - last_year) * (last - first) / (n - 1)
              WHEN method = 'moving_average' AND n >= 5 THEN recent ELSE last END AS forecast
  FROM s, (SELECT unnest([5, 10, 20])::INT AS horizon), (SELECT unnest(['naive', 'drift', 'moving_average']) AS method)
), c AS (
  SELECT target, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY target, iso3, year ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn FROM o)
  WHERE rn = 1 AND value IS NOT NULL
)
SELECT a.target, a.horizon, a.cutoff_year, a.method, count(*) AS areas, sqrt(avg((c.value - a.forecast) ** 2)) AS rmse,
       sqrt(avg((c.value - b.forecast) ** 2)) AS hindsight_rmse
FROM f a JOIN f b USING (target, iso3, cutoff_year, horizon, method)
JOIN c ON c.target = a.target AND c.iso3 = a.iso3 AND c.year = a.cutoff_year + a.horizon
WHERE a.view = 'then' AND b.view = 'today' GROUP BY ALL
