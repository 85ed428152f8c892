-- Rows per province and report day, rows arriving within a day, late share.
SELECT province, date, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE delay IN (0, 1))::BIGINT AS n_first_day,
       1 - count(*) FILTER (WHERE delay IN (0, 1)) / count(*) AS late_share
FROM {{_placed_case_delays}} d
GROUP BY province, date
