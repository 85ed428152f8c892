-- Dense cumulative confirmed totals per country and day, NULL counted as 0.
WITH long AS (
    SELECT CASE country_region
               WHEN 'Korvana, South' THEN 'South Korvana' WHEN 'Talvoria*' THEN 'Talvoria'
               WHEN 'Mirevia (East)' THEN 'East Mirevia' WHEN 'Duskar Rep.' THEN 'Duskar Republic'
               WHEN 'Cabo Lindar' THEN 'Cape Lindar' WHEN 'Arvenia, Union of' THEN 'Union of Arvenia'
               ELSE country_region END AS country,
           CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date, v
    FROM (SELECT * FROM world_confirmed) w
          UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
)
SELECT country, date, coalesce(sum(v), 0)::BIGINT AS cumsum FROM long GROUP BY country, date
