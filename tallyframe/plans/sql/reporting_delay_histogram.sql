-- Reporting delays per province in fixed buckets.
SELECT province,
       CASE WHEN delay < 0 THEN '<0' WHEN delay = 0 THEN '0' WHEN delay = 1 THEN '1' WHEN delay = 2 THEN '2'
            WHEN delay <= 6 THEN '3-6' WHEN delay <= 13 THEN '7-13' WHEN delay <= 29 THEN '14-29' ELSE '30+' END AS bucket,
       count(*)::BIGINT AS n_rows
FROM {{_placed_case_delays}} d
GROUP BY 1, 2
