-- Daily counts per country of the three feeds, without gaps or negative days.
WITH pop AS {{country_population}},
feeds AS (
    SELECT 'confirmed' AS feed, * FROM (WITH wide AS (SELECT * FROM world_confirmed) SELECT * FROM {{_corrected_rows}} r)
    UNION ALL SELECT 'deaths', * FROM (WITH wide AS (SELECT * FROM world_deaths) SELECT * FROM {{_corrected_rows}} r)
    UNION ALL SELECT 'recovered', * FROM (WITH wide AS (SELECT * FROM world_recovered) SELECT * FROM {{_corrected_rows}} r)
), totals AS (
    SELECT feed, {{_country_alias_expr}} AS country, date, sum(total)::BIGINT AS cumsum FROM feeds GROUP BY ALL
), counted AS (
    SELECT *, coalesce(cumsum - lag(cumsum) OVER (PARTITION BY feed, country ORDER BY date), 0)::BIGINT AS count FROM totals
)
SELECT c.feed, c.country, c.date, c.count, c.cumsum,
       c.count / nullif(p.population, 0) * 1000000 AS count_per_MM, c.cumsum / nullif(p.population, 0) * 1000000 AS cumsum_per_MM
FROM counted c LEFT JOIN pop p ON c.country = p.country
