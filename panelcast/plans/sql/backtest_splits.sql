-- Train and test years per target and horizon over the panel of 2000 to 2024.
WITH o AS (SELECT * FROM indicator_obs WHERE iso3 IS NOT NULL AND year BETWEEN 2000 AND 2024), k AS (
  SELECT iso3, year, row_number() OVER (PARTITION BY iso3 ORDER BY year DESC) - 1 AS later FROM (SELECT DISTINCT iso3, year FROM o)
), c AS (
  SELECT indicator AS target, iso3, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         row_number() OVER (PARTITION BY indicator, iso3, year
                            ORDER BY loaded_at DESC, CASE WHEN isnan(value) THEN NULL ELSE value END DESC NULLS LAST) AS rn
  FROM o WHERE indicator IN ('unemployment_rate','labor_force_participation','gdp_per_capita','services_employment_share',
    'industry_employment_share','agriculture_employment_share','wage_employees','vulnerable_employment')
), known AS (SELECT DISTINCT target, iso3 FROM c WHERE rn = 1 AND value IS NOT NULL), y AS (
  SELECT target, h AS horizon, year, count(*) AS n
  FROM known JOIN k USING (iso3), (SELECT unnest([5, 10, 20])::INT AS h) WHERE later >= h GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER w AS i, count(*) OVER p AS total, sum(n) OVER w AS train_rows, sum(n) OVER p AS all_rows,
         max(year) OVER p AS last_year, lead(year) OVER w AS test_year, lead(n) OVER w AS next_rows
  FROM y WINDOW w AS (PARTITION BY target, horizon ORDER BY year), p AS (PARTITION BY target, horizon)
), m AS (SELECT *, total <= 3 OR (horizon = 20 AND total <= 5) AS single FROM r WHERE total >= 2)
SELECT target, horizon, CASE WHEN single THEN 1 ELSE i - 2 END AS split, CASE WHEN single THEN 'holdout' ELSE 'rolling' END AS mode,
       year AS train_end_year, test_year, CASE WHEN single THEN last_year ELSE test_year END AS test_end_year, train_rows,
       CASE WHEN single THEN all_rows - train_rows ELSE next_rows END AS test_rows, train_rows >= 10 AS used
FROM m WHERE CASE WHEN single THEN i = floor(0.6 * total) ELSE i BETWEEN 3 AND least(total - 1, 10) END
