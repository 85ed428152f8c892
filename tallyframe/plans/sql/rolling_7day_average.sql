-- Seven-day trailing average of new cases per province on a gap-free calendar.
WITH s AS {{province_cases_series}},
pop AS {{province_population}},
bounds AS (SELECT province, min(date) AS first, max(date) AS last FROM s GROUP BY province),
days AS (
    SELECT province, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds
), filled AS (
    SELECT d.province, d.date, coalesce(s.count, 0)::BIGINT AS count
    FROM days d LEFT JOIN s ON d.province = s.province AND d.date = s.date
), avg AS (
    SELECT *, sum(count) OVER (PARTITION BY province ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
    FROM filled
)
SELECT a.province, a.date, a.count, a.avg_7d, a.avg_7d / nullif(pop.population, 0) * 1000000 AS avg_7d_per_MM
FROM avg a LEFT JOIN pop ON a.province = pop.province
