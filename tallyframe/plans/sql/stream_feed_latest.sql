-- After the whole stream: the latest typed value per region, metric and day.
SELECT health_region, metric, date, value, revised, loaded_at FROM {{_feed_latest_values}} l
