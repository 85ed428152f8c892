-- Cases per raw province, report day and age band; running totals per band,
-- day axis per province.
WITH lines AS (
    SELECT province, age,
           CASE WHEN regexp_full_match(date_report, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(date_report, '%d-%m-%Y') AS DATE) END AS date
    FROM case_lines
), banded AS (
    SELECT province, date, {{_age_band_expr}} AS age
    FROM (SELECT *, regexp_extract(age, '[0-9]+') AS digits FROM lines
          WHERE province IS NOT NULL AND date IS NOT NULL) x
), counted AS (
    SELECT province, date, age, count(*)::BIGINT AS count FROM banded GROUP BY province, date, age
)
SELECT province, date, strftime(date, '%Y-%m-%d') AS date_str,
       date_diff('day', min(date) OVER (PARTITION BY province), date)::BIGINT AS num_days,
       age, count,
       sum(count) OVER (PARTITION BY province, age ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumsum
FROM counted
