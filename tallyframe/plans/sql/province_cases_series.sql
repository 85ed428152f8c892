-- Cases per province and report day with running totals, day axis and rates.
WITH pop AS {{province_population}},
lines AS (
    SELECT CASE province WHEN 'NT' THEN 'North Tessary' WHEN 'UV' THEN 'Upper Vell'
                         WHEN 'FI' THEN 'Fenwick Isles' WHEN 'ST' THEN 'Saltmarsh Territories'
                         ELSE province END AS province,
           CASE WHEN regexp_full_match(date_report, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN CAST(try_strptime(date_report, '%d-%m-%Y') AS DATE) END AS date
    FROM case_lines
), counted AS (
    SELECT province, date, count(*)::BIGINT AS count
    FROM lines WHERE province IS NOT NULL AND date IS NOT NULL
    GROUP BY province, date
), series AS (
    SELECT *,
           sum(count) OVER (PARTITION BY province ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumsum,
           date_diff('day', min(date) OVER (PARTITION BY province), date)::BIGINT AS num_days
    FROM counted
)
SELECT s.province, s.date, strftime(s.date, '%Y-%m-%d') AS date_str, s.num_days, s.count, s.cumsum,
       s.count / nullif(p.population, 0) * 1000000 AS count_per_MM,
       s.cumsum / nullif(p.population, 0) * 1000000 AS cumsum_per_MM
FROM series s LEFT JOIN pop p ON s.province = p.province
