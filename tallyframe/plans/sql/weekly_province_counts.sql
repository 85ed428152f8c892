-- Placed cases per province and week, absolute and per million.
WITH pop AS {{province_population}},
w AS (
    SELECT province_name AS province, date_trunc('week', date)::DATE AS week_start, count(*)::BIGINT AS count
    FROM {{_placed_cases}} p GROUP BY 1, 2
)
SELECT w.province, w.week_start, w.count, w.count / nullif(pop.population, 0) * 1000000 AS count_per_MM
FROM w LEFT JOIN pop ON w.province = pop.province
