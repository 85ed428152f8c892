-- Weekly cases per new test per province.
WITH cases AS (
    SELECT province_name AS province, date_trunc('week', date)::DATE AS week_start, count(*)::BIGINT AS cases
    FROM {{_placed_cases}} p GROUP BY 1, 2
), region AS (
    SELECT hr_name, arg_max(province, (updated_at, hr_id)) AS province FROM health_regions GROUP BY hr_name
), tests AS (
    SELECT r.province, date_trunc('week', t.date)::DATE AS week_start, sum(t.count)::BIGINT AS tests
    FROM {{testing_series}} t JOIN region r ON t.health_region = r.hr_name
    GROUP BY 1, 2
)
SELECT coalesce(c.province, t.province) AS province, coalesce(c.week_start, t.week_start) AS week_start,
       coalesce(c.cases, 0)::BIGINT AS cases, coalesce(t.tests, 0)::BIGINT AS tests,
       coalesce(c.cases, 0) / nullif(coalesce(t.tests, 0), 0) AS positivity
FROM cases c FULL OUTER JOIN tests t ON c.province = t.province AND c.week_start = t.week_start
