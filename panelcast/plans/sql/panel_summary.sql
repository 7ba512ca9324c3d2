-- Areas, year range, indicator names and panel rows.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
), p AS (SELECT DISTINCT iso3, year FROM o)
SELECT (SELECT count(DISTINCT iso3) FROM p) AS areas,
       (SELECT min(year) FROM p) AS first_year,
       (SELECT max(year) FROM p) AS last_year,
       (SELECT min(year) FROM p)::VARCHAR || '-' || (SELECT max(year) FROM p)::VARCHAR AS years_range,
       (SELECT count(DISTINCT indicator) FROM o) AS indicators,
       (SELECT count(*) FROM p) AS rows
