-- Daily recovery increases of the health regions summed per province, with
-- running totals, day axis and rates from the province page.
WITH pop AS {{province_population}},
latest AS (
    SELECT * FROM {{_feed_latest_values}} l WHERE metric = 'recovered'
), diffed AS (
    SELECT province, date, value - lag(value) OVER (PARTITION BY health_region ORDER BY date) AS count
    FROM latest
), daily AS (
    SELECT province, date, sum(count)::BIGINT AS count
    FROM diffed WHERE count > 0 AND province IS NOT NULL
    GROUP BY province, date
), series AS (
    SELECT *,
           sum(count) OVER (PARTITION BY province ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumsum,
           date_diff('day', min(date) OVER (PARTITION BY province), date)::BIGINT AS num_days
    FROM daily
)
SELECT s.province, s.date, strftime(s.date, '%Y-%m-%d') AS date_str, s.num_days, s.count, s.cumsum,
       s.count / nullif(p.population, 0) * 1000000 AS count_per_MM,
       s.cumsum / nullif(p.population, 0) * 1000000 AS cumsum_per_MM
FROM series s LEFT JOIN pop p ON s.province = p.province
