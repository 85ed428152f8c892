-- The province case series over the latest version of each case.
WITH pop AS {{province_population}},
counted AS (
    SELECT province_name AS province, date, count(*)::BIGINT AS count
    FROM (
        SELECT u.*, {{_province_alias_expr}} AS province_name,
               (SELECT {{_dmy_date_expr}} FROM (SELECT u.date_report AS d)) AS date
        FROM {{case_line_upsert}} u
    ) x
    WHERE province_name IS NOT NULL AND date IS NOT NULL
    GROUP BY province_name, date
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
