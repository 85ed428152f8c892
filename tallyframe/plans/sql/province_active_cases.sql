-- Reported cases less deaths and recoveries per province and calendar day.
WITH cases AS (SELECT province, date, cumsum FROM {{province_cases_series}} c),
deaths AS (SELECT province, date, cumsum FROM {{province_deaths_series}} d),
days AS (
    SELECT province, CAST(unnest(generate_series(min(date), (SELECT max(date) FROM cases), INTERVAL 1 DAY)) AS DATE) AS date FROM cases GROUP BY province
), known AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY province, health_region, date ORDER BY loaded_at DESC, value DESC NULLS LAST) AS rn
        FROM (SELECT {{_feed_typed_expr}} FROM cumulative_feed) t WHERE date IS NOT NULL AND metric = 'recovered'
    ) x WHERE rn = 1 AND value IS NOT NULL
), region_days AS (
    SELECT d.province, d.date, r.health_region FROM days d JOIN (SELECT DISTINCT province, health_region FROM known) r ON d.province = r.province
), recovered AS (
    SELECT d.province, d.date, sum(k.value) AS recovered
    FROM region_days d ASOF JOIN known k ON d.province = k.province AND d.health_region = k.health_region AND d.date >= k.date
    GROUP BY d.province, d.date
), joined AS (
    SELECT d.province, d.date, c.cumsum AS cases, coalesce(x.cumsum, 0) AS deaths, coalesce(r.recovered, 0)::BIGINT AS recovered
    FROM days d ASOF JOIN cases c ON d.province = c.province AND d.date >= c.date
    ASOF LEFT JOIN deaths x ON d.province = x.province AND d.date >= x.date
    LEFT JOIN recovered r ON d.province = r.province AND d.date = r.date
)
SELECT j.*, cases - deaths - recovered AS active, (cases - deaths - recovered) / nullif(p.population, 0) * 1000000 AS active_per_MM
FROM joined j LEFT JOIN {{province_population}} p ON j.province = p.province
