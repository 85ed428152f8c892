-- Region days above the mean of days 9 to 3 before plus three standard deviations.
WITH counted AS (SELECT health_region, date, count FROM {{health_region_case_series}} h),
bounds AS (SELECT health_region, min(date) AS first, max(date) AS last FROM counted GROUP BY health_region),
days AS (SELECT health_region, first, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
filled AS (SELECT d.*, coalesce(c.count, 0) AS count FROM days d LEFT JOIN counted c USING (health_region, date)),
judged AS (
    SELECT *, sum(count) OVER w AS s, sum(count * count) OVER w AS q
    FROM filled WINDOW w AS (PARTITION BY health_region ORDER BY date ROWS BETWEEN 9 PRECEDING AND 3 PRECEDING)
)
SELECT health_region, date, count, s / 7.0 AS expected, s / 7.0 + 3 * sqrt((7 * q - s * s) / 42.0) AS threshold
FROM judged
WHERE date_diff('day', first, date) >= 9 AND count >= 3 AND 7 * count > s AND 6 * (7 * count - s) * (7 * count - s) > 63 * (7 * q - s * s)
