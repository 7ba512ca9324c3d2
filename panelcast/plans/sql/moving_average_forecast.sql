-- Mean of a series' last five non-null values; naive below five values.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
), r AS (
  SELECT indicator, iso3, value, row_number() OVER (PARTITION BY indicator, iso3 ORDER BY year DESC) AS back
  FROM c WHERE value IS NOT NULL
), e AS (
  SELECT c.indicator, c.iso3, count(r.value) AS n, avg(r.value) FILTER (WHERE r.back <= 5) AS ma,
         max(r.value) FILTER (WHERE r.back = 1) AS last
  FROM (SELECT DISTINCT indicator, iso3 FROM c) c LEFT JOIN r USING (indicator, iso3)
  GROUP BY c.indicator, c.iso3
)
SELECT indicator, iso3, step::INTEGER AS step, CASE WHEN n >= 5 THEN ma ELSE last END AS forecast,
       CASE WHEN n >= 5 THEN 'moving_average' ELSE 'naive' END AS method_used
FROM e, range(1, 21) t(step)
