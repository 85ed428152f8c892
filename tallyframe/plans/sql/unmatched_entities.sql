-- Entities of each published series with no row in their population table.
WITH cp AS {{country_population}},
pp AS {{province_population}}
SELECT DISTINCT 'world_cases_series' AS dataset, country AS entity FROM {{world_cases_series}} a WHERE country NOT IN (SELECT country FROM cp WHERE country IS NOT NULL)
UNION ALL
SELECT DISTINCT 'world_deaths_series', country FROM {{world_deaths_series}} b WHERE country NOT IN (SELECT country FROM cp WHERE country IS NOT NULL)
UNION ALL
SELECT DISTINCT 'world_recovered_series', country FROM {{world_recovered_series}} c WHERE country NOT IN (SELECT country FROM cp WHERE country IS NOT NULL)
UNION ALL
SELECT DISTINCT 'province_cases_series', province FROM {{province_cases_series}} d WHERE province NOT IN (SELECT province FROM pp WHERE province IS NOT NULL)
UNION ALL
SELECT DISTINCT 'province_deaths_series', province FROM {{province_deaths_series}} e WHERE province NOT IN (SELECT province FROM pp WHERE province IS NOT NULL)
UNION ALL
SELECT DISTINCT 'recovered_series', health_region FROM {{recovered_series}} f WHERE health_region NOT IN (SELECT hr_name FROM health_regions)
UNION ALL
SELECT DISTINCT 'testing_series', health_region FROM {{testing_series}} g WHERE health_region NOT IN (SELECT hr_name FROM health_regions)
