-- Straight line from a series' first to last non-null value; naive below two values.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
), e AS (
  SELECT indicator, iso3, count(value) AS n,
         arg_min(value, year) FILTER (WHERE value IS NOT NULL) AS first,
         arg_max(value, year) FILTER (WHERE value IS NOT NULL) AS last
  FROM c GROUP BY indicator, iso3
)
SELECT indicator, iso3, step::INTEGER AS step,
       CASE WHEN n >= 2 THEN last + step * (last - first) / (n - 1) ELSE last END AS forecast,
       CASE WHEN n >= 2 THEN 'drift' ELSE 'naive' END AS method_used
FROM e, range(1, 21) t(step)
