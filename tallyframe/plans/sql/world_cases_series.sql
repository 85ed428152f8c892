-- Daily changes per country from the wide confirmed matrix, with rates.
WITH pop AS {{country_population}},
long AS (
    SELECT CASE country_region
               WHEN 'Korvana, South' THEN 'South Korvana' WHEN 'Talvoria*' THEN 'Talvoria'
               WHEN 'Mirevia (East)' THEN 'East Mirevia' WHEN 'Duskar Rep.' THEN 'Duskar Republic'
               WHEN 'Cabo Lindar' THEN 'Cape Lindar' WHEN 'Arvenia, Union of' THEN 'Union of Arvenia'
               ELSE country_region END AS country,
           CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date, v
    FROM (SELECT * FROM world_confirmed) w
          UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), totals AS (
    SELECT country, date, coalesce(sum(v), 0)::BIGINT AS cumsum FROM long GROUP BY country, date
), diffed AS (
    SELECT *, coalesce(cumsum - lag(cumsum) OVER (PARTITION BY country ORDER BY date), 0)::BIGINT AS count FROM totals
), changed AS (
    SELECT *, date_diff('day', min(date) OVER (PARTITION BY country), date)::BIGINT AS num_days
    FROM diffed WHERE count <> 0
)
SELECT c.country, c.date, c.num_days, c.count, c.cumsum,
       c.count / nullif(p.population, 0) * 1000000 AS count_per_MM,
       c.cumsum / nullif(p.population, 0) * 1000000 AS cumsum_per_MM
FROM changed c LEFT JOIN pop p ON c.country = p.country
