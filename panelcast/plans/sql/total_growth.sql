-- Percent change between an area's first and last panel year, per indicator.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
), y AS (
  SELECT iso3, min(year) AS y0, max(year) AS y1, count(DISTINCT year) AS ny FROM c GROUP BY iso3
), e AS (
  SELECT c.indicator, c.iso3,
         max(CASE WHEN c.year = y.y0 THEN c.value END) AS first,
         max(CASE WHEN c.year = y.y1 THEN c.value END) AS last
  FROM c JOIN y USING (iso3) WHERE y.ny >= 2 GROUP BY c.indicator, c.iso3
)
SELECT indicator, iso3, first, last, 100.0 * (last - first) / abs(first) AS growth_pct
FROM e WHERE first IS NOT NULL AND last IS NOT NULL AND first <> 0
