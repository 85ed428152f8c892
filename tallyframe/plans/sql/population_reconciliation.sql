-- Summed health-region populations per province next to the province page figure.
WITH pop AS {{province_population}},
r AS (
    SELECT province, count(*)::BIGINT AS n_regions, coalesce(sum(population), 0)::BIGINT AS hr_population,
           count(*) FILTER (WHERE population IS NULL OR population = 0)::BIGINT AS n_missing
    FROM health_regions GROUP BY province
)
SELECT r.province, r.n_regions, r.hr_population, r.n_missing, pop.population AS page_population,
       r.hr_population / nullif(pop.population, 0) AS coverage
FROM r LEFT JOIN pop ON r.province = pop.province
