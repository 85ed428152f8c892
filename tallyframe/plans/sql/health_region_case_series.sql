-- Cases per health region and report day with rates from the region table.
WITH pop AS (
    SELECT hr_name AS health_region, arg_max(population, (updated_at, hr_id)) AS population
    FROM health_regions GROUP BY hr_name
), counted AS (
    SELECT health_region, date, count(*)::BIGINT AS count
    FROM (SELECT c.health_region, (SELECT {{_dmy_date_expr}} FROM (SELECT c.date_report AS d)) AS date FROM case_lines c) x
    WHERE date IS NOT NULL AND health_region IS NOT NULL AND health_region <> 'Not Reported'
    GROUP BY health_region, date
), series AS (
    SELECT *,
           sum(count) OVER (PARTITION BY health_region ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumsum,
           date_diff('day', min(date) OVER (PARTITION BY health_region), date)::BIGINT AS num_days
    FROM counted
)
SELECT s.health_region, s.date, strftime(s.date, '%Y-%m-%d') AS date_str, s.num_days, s.count, s.cumsum,
       s.count / nullif(p.population, 0) * 1000000 AS count_per_MM,
       s.cumsum / nullif(p.population, 0) * 1000000 AS cumsum_per_MM
FROM series s LEFT JOIN pop p ON s.health_region = p.health_region
