-- Every raw health-region spelling of the line lists and the feed, with row
-- counts per source and its exact, folded (case and white space) or missing
-- match in the region table.
WITH raw AS (
    SELECT health_region, 'case' AS src FROM case_lines
    UNION ALL SELECT health_region, 'death' FROM death_lines
    UNION ALL SELECT health_region, 'feed' FROM cumulative_feed
), counted AS (
    SELECT health_region AS health_region_raw,
           count(*) FILTER (WHERE src = 'case')::BIGINT AS n_case_rows,
           count(*) FILTER (WHERE src = 'death')::BIGINT AS n_death_rows,
           count(*) FILTER (WHERE src = 'feed')::BIGINT AS n_feed_rows
    FROM raw GROUP BY health_region
), regions AS (
    SELECT hr_name, arg_max(province, (updated_at, hr_id)) AS province FROM health_regions GROUP BY hr_name
), folded AS (
    SELECT lower(trim(regexp_replace(hr_name, '[ \t\r\n]+', ' ', 'g'))) AS fold,
           min(hr_name) AS name, arg_min(province, hr_name) AS province, count(*) AS n
    FROM regions GROUP BY 1
)
SELECT c.health_region_raw,
       coalesce(e.hr_name, CASE WHEN f.n = 1 THEN f.name END) AS health_region,
       CASE WHEN e.hr_name IS NOT NULL THEN e.province WHEN f.n = 1 THEN f.province END AS province,
       CASE WHEN e.hr_name IS NOT NULL THEN 'exact' WHEN f.n = 1 THEN 'folded'
            WHEN f.n > 1 THEN 'ambiguous' ELSE 'none' END AS match,
       c.n_case_rows, c.n_death_rows, c.n_feed_rows
FROM counted c
LEFT JOIN regions e ON c.health_region_raw = e.hr_name
LEFT JOIN folded f ON lower(trim(regexp_replace(c.health_region_raw, '[ \t\r\n]+', ' ', 'g'))) = f.fold
