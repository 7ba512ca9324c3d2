-- Ten highest areas per indicator in the latest observed year.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
)
SELECT indicator, rank::INTEGER AS rank, iso3, value FROM (
  SELECT indicator, iso3, value, row_number() OVER (PARTITION BY indicator ORDER BY value DESC, iso3) AS rank
  FROM c WHERE year = (SELECT max(year) FROM c) AND value IS NOT NULL) WHERE rank <= 10
