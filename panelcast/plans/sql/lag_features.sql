-- Values one to three panel rows back per indicator and area, on every panel year of the area.
WITH o AS (
  SELECT indicator, iso3, year, CASE WHEN isnan(value) THEN NULL ELSE value END AS value, loaded_at
  FROM indicator_obs WHERE iso3 IS NOT NULL AND year IS NOT NULL
), c AS (
  SELECT indicator, iso3, year, value FROM (
    SELECT *, row_number() OVER (PARTITION BY indicator, iso3, year
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
    FROM o) WHERE rn = 1
), py AS (SELECT DISTINCT iso3, year FROM o), ind AS (SELECT unnest([
  'unemployment_rate','labor_force_participation','gdp_per_capita','services_employment_share',
  'industry_employment_share','agriculture_employment_share','wage_employees','vulnerable_employment',
  'internet_users','mobile_subscriptions','secure_internet_servers','high_tech_exports','rd_spend_pct_gdp',
  'patent_applications','researchers_per_million','scientific_articles','tertiary_enrollment',
  'secondary_completion','adult_literacy','education_expenditure','gdp_growth','urban_population',
  'inflation_cpi','trade_pct_gdp','electricity_access','population_density','age_dependency_ratio',
  'female_labor_participation']) AS indicator), g AS (
  SELECT ind.indicator, py.iso3, py.year, c.value FROM py CROSS JOIN ind
  LEFT JOIN c ON c.indicator = ind.indicator AND c.iso3 = py.iso3 AND c.year = py.year
)
SELECT indicator, iso3, year, value,
       lag(value, 1) OVER w AS lag1, lag(value, 2) OVER w AS lag2, lag(value, 3) OVER w AS lag3
FROM g WINDOW w AS (PARTITION BY indicator, iso3 ORDER BY year)
