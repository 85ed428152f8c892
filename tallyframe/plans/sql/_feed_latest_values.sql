-- One row per region, metric and date: latest load, then larger value, NULL losing.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY health_region, metric, date
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST, revised DESC) AS rn
    FROM (SELECT {{_feed_typed_expr}} FROM cumulative_feed) t
    WHERE date IS NOT NULL
) x WHERE rn = 1
