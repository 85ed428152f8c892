-- Seven-day growth factor of cumulative cases and doubling time.
WITH s AS {{province_cases_series}},
g AS (
    SELECT a.province, a.date, a.cumsum,
           (SELECT arg_max(b.cumsum, b.date) FROM s b WHERE b.province = a.province AND b.date <= a.date - INTERVAL 7 DAY) AS prior_cumsum
    FROM s a
)
SELECT province, date, cumsum, prior_cumsum,
       cumsum / nullif(prior_cumsum, 0) AS growth_7d,
       CASE WHEN cumsum / nullif(prior_cumsum, 0) > 1 THEN 7 * ln(2) / ln(cumsum / nullif(prior_cumsum, 0)) END AS doubling_days
FROM g
