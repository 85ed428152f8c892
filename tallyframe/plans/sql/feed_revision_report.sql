-- Every date whose value fell below the previous date's value.
WITH prev AS (
    SELECT *, lag(value) OVER (PARTITION BY health_region, metric ORDER BY date) AS previous_value
    FROM {{_feed_latest_values}} l
)
SELECT health_region, metric, date, previous_value, value, previous_value - value AS drop, coalesce(revised, false) AS starred
FROM prev WHERE value < previous_value
