-- Count, mean, sample std, min and max of every indicator's winning observations.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
)
SELECT indicator, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, max(value) AS max
FROM c GROUP BY indicator
