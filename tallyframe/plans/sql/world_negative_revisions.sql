-- Days on which a country's summed total fell, for the three wide feeds.
SELECT 'confirmed' AS feed, country, date, count, cumsum FROM {{world_cases_series}} a WHERE count < 0
UNION ALL
SELECT 'deaths', country, date, count, cumsum FROM {{world_deaths_series}} b WHERE count < 0
UNION ALL
SELECT 'recovered', country, date, count, cumsum FROM {{world_recovered_series}} c WHERE count < 0
