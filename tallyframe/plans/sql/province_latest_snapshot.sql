-- Latest cumulative cases per province with rate, day axis and rank.
WITH s AS {{province_cases_series}},
latest AS (
    SELECT province, max(date) AS last_date, arg_max(cumsum, date) AS cumsum, arg_max(cumsum_per_MM, date) AS cumsum_per_MM,
           arg_max(num_days, date) AS num_days, count(*)::BIGINT AS n_report_days
    FROM s GROUP BY province
)
SELECT l.province, l.last_date, l.cumsum, l.cumsum_per_MM, l.num_days, l.n_report_days,
       CASE WHEN l.cumsum_per_MM IS NULL THEN NULL
            ELSE (1 + (SELECT count(*) FROM latest o WHERE o.cumsum_per_MM > l.cumsum_per_MM))::INTEGER END AS rank
FROM latest l
