-- Coverage of the feed per health region and metric.
SELECT health_region, metric,
       count(*)::BIGINT AS n_dates,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_missing,
       min(date) AS first_date, max(date) AS last_date,
       count(value) = 0 AS all_missing
FROM {{_feed_latest_values}} l
GROUP BY health_region, metric
