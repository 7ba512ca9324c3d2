-- Versions of every observation: a delivery counts when its value differs from the one before.
WITH d AS (
  SELECT indicator, iso3, year, loaded_at, max(CASE WHEN isnan(value) THEN NULL ELSE value END) AS value
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS rn
  FROM d WINDOW w AS (PARTITION BY indicator, iso3, year ORDER BY loaded_at)
)
SELECT indicator, iso3, year, row_number() OVER w AS version, value, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, value - before AS change
FROM p WHERE rn = 1 OR value IS DISTINCT FROM before
WINDOW w AS (PARTITION BY indicator, iso3, year ORDER BY loaded_at)
