-- Weekly cases per new test per health region.
WITH cases AS (
    SELECT health_region, date_trunc('week', date)::DATE AS week_start, count(*)::BIGINT AS cases
    FROM (SELECT c.health_region, (SELECT {{_dmy_date_expr}} FROM (SELECT c.date_report AS d)) AS date FROM case_lines c) x
    WHERE date IS NOT NULL AND health_region IS NOT NULL AND health_region <> 'Not Reported'
    GROUP BY 1, 2
), tests AS (
    SELECT health_region, date_trunc('week', date)::DATE AS week_start, sum(count)::BIGINT AS tests
    FROM {{testing_series}} t GROUP BY 1, 2
)
SELECT coalesce(c.health_region, t.health_region) AS health_region,
       coalesce(c.week_start, t.week_start) AS week_start,
       coalesce(c.cases, 0)::BIGINT AS cases, coalesce(t.tests, 0)::BIGINT AS tests,
       coalesce(c.cases, 0) / nullif(coalesce(t.tests, 0), 0) AS positivity
FROM cases c FULL OUTER JOIN tests t ON c.health_region = t.health_region AND c.week_start = t.week_start
