-- Days from each province's first report to 100, 1,000 and 10,000 cumulative cases.
WITH s AS {{province_cases_series}}
SELECT province, min(date) AS first_date,
       min(num_days) FILTER (WHERE cumsum >= 100) AS days_to_100,
       min(num_days) FILTER (WHERE cumsum >= 1000) AS days_to_1000,
       min(num_days) FILTER (WHERE cumsum >= 10000) AS days_to_10000
FROM s GROUP BY province
