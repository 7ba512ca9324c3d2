-- Distinct raw observation rows and how often each occurs.
SELECT indicator, country, iso3, year, value, loaded_at, count(*) AS copies
FROM indicator_obs GROUP BY ALL
