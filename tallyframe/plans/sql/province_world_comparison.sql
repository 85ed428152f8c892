-- Provinces and the federation among the countries on each day since their first report.
WITH subjects AS (
    SELECT 'province' AS level, province AS name, num_days, cumsum_per_MM AS v FROM {{province_cases_series}} p
    UNION ALL
    SELECT 'federation', 'Total', num_days, cumsum / nullif((SELECT population FROM {{province_population}} t WHERE province = 'Total'), 0) * 1000000
    FROM {{national_daily_totals}} n
), peers AS (
    SELECT country AS name, num_days, cumsum_per_MM AS v FROM {{world_cases_series}} w
), days AS (
    SELECT level, name, unnest(range(0, max(num_days) + 1)) AS day FROM subjects WHERE v IS NOT NULL GROUP BY level, name
), peer_days AS (
    SELECT name, unnest(range(0, max(num_days) + 1)) AS day FROM peers WHERE v IS NOT NULL GROUP BY name
), own AS (
    SELECT d.*, s.v FROM days d ASOF JOIN (SELECT * FROM subjects WHERE v IS NOT NULL) s
      ON d.level = s.level AND d.name = s.name AND d.day >= s.num_days
), other AS (
    SELECT d.*, s.v FROM peer_days d ASOF JOIN (SELECT * FROM peers WHERE v IS NOT NULL) s ON d.name = s.name AND d.day >= s.num_days
)
SELECT o.level, o.name, o.day AS num_days, o.v AS cumsum_per_MM, count(p.v) AS n_countries,
       count(p.v) FILTER (p.v < o.v) AS n_below, median(p.v) AS country_median
FROM own o LEFT JOIN other p ON o.day = p.day GROUP BY o.level, o.name, o.day, o.v
