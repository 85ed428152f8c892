-- Daily increases of the recovered metric per health region, with rates.
WITH pop AS (
    SELECT hr_name AS health_region, arg_max(population, (updated_at, hr_id)) AS population
    FROM health_regions GROUP BY hr_name
), latest AS (
    SELECT * FROM {{_feed_latest_values}} l WHERE metric = 'recovered'
), diffed AS (
    SELECT health_region, date, value, value - lag(value) OVER (PARTITION BY health_region ORDER BY date) AS count
    FROM latest
), kept AS (
    SELECT *, date_diff('day', min(date) OVER (PARTITION BY health_region), date)::BIGINT AS num_days
    FROM diffed WHERE count > 0
)
SELECT k.health_region, k.date, strftime(k.date, '%Y-%m-%d') AS date_str, k.num_days,
       k.count::BIGINT AS count, k.value::BIGINT AS cumsum,
       k.count / nullif(p.population, 0) * 1000000 AS count_per_MM,
       k.value / nullif(p.population, 0) * 1000000 AS cumsum_per_MM
FROM kept k LEFT JOIN pop p ON k.health_region = p.health_region
