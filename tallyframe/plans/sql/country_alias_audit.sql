-- Every raw country spelling of the wide feeds with canonical name, confirmed row count and population presence.
WITH pop AS {{country_population}},
raw AS (
    SELECT country_region FROM world_confirmed UNION SELECT country_region FROM world_deaths
    UNION SELECT country_region FROM world_recovered
), counts AS (SELECT country_region, count(*)::BIGINT AS n FROM world_confirmed GROUP BY country_region),
named AS (
    SELECT r.country_region AS country_raw, {{_country_alias_expr}} AS country, coalesce(c.n, 0)::BIGINT AS n_rows
    FROM raw r LEFT JOIN counts c USING (country_region)
)
SELECT country_raw, country, n_rows, EXISTS (SELECT 1 FROM pop WHERE pop.country = named.country) AS has_population
FROM named
