-- Cells of the gap-filled panel that changed with the deliveries since 2025.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), s AS (SELECT 'new' AS side, * FROM o UNION ALL SELECT 'old', * FROM o WHERE loaded_at < TIMESTAMP '2025-01-01'), c AS (
  SELECT side, indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY side, indicator, iso3, year ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM s) WHERE rn = 1
), ind AS (SELECT unnest([
  'unemployment_rate','labor_force_participation','gdp_per_capita','services_employment_share',
  'industry_employment_share','agriculture_employment_share','wage_employees','vulnerable_employment',
  'internet_users','mobile_subscriptions','secure_internet_servers','high_tech_exports','rd_spend_pct_gdp',
  'patent_applications','researchers_per_million','scientific_articles','tertiary_enrollment',
  'secondary_completion','adult_literacy','education_expenditure','gdp_growth','urban_population',
  'inflation_cpi','trade_pct_gdp','electricity_access','population_density','age_dependency_ratio',
  'female_labor_participation']) AS indicator), g AS (
  SELECT k.side, ind.indicator, k.iso3, k.year, c.value AS seen
  FROM (SELECT DISTINCT side, iso3, year FROM s) k CROSS JOIN ind
  LEFT JOIN c ON c.side = k.side AND c.indicator = ind.indicator AND c.iso3 = k.iso3 AND c.year = k.year
), f AS (
  SELECT *, coalesce(last_value(seen IGNORE NULLS) OVER (PARTITION BY side, indicator, iso3 ORDER BY year),
                     first_value(seen IGNORE NULLS) OVER (PARTITION BY side, indicator, iso3 ORDER BY year
                                                          ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS value
  FROM g
)
SELECT n.indicator, n.iso3, n.year,
       CASE WHEN b.iso3 IS NULL THEN 'new_row' WHEN n.seen IS DISTINCT FROM b.seen THEN 'delivered' ELSE 'filled' END AS change,
       b.value AS before, n.value AS after
FROM (SELECT * FROM f WHERE side = 'new') n LEFT JOIN (SELECT * FROM f WHERE side = 'old') b USING (indicator, iso3, year)
WHERE b.iso3 IS NULL OR n.value IS DISTINCT FROM b.value
