-- The five province datasets that the spreadsheet's sheets give.
WITH pop AS {{province_population}},
listed AS (
    SELECT 'cases' AS kind, * FROM (SELECT nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Cases' AND row_idx = 3), 'date_report')], ''), 'NA') AS d, nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Cases' AND row_idx = 3), 'province')], ''), 'NA') AS province, nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Cases' AND row_idx = 3), 'age')], ''), 'NA') AS age FROM sheet_grid WHERE sheet = 'Cases' AND row_idx > 3)
    UNION ALL SELECT 'deaths', * FROM (SELECT nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Mortality' AND row_idx = 3), 'date_death_report')], ''), 'NA') AS d, nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Mortality' AND row_idx = 3), 'province')], ''), 'NA') AS province, nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Mortality' AND row_idx = 3), 'age')], ''), 'NA') AS age FROM sheet_grid WHERE sheet = 'Mortality' AND row_idx > 3)
), dated AS (
    SELECT kind, province AS raw_province, {{_province_alias_expr}} AS province, {{_dmy_date_expr}} AS date, age,
           coalesce(regexp_extract(age, '[0-9]+'), '') AS digits
    FROM listed
), placed AS (
    SELECT *, {{_age_band_expr}} AS band FROM dated WHERE province IS NOT NULL AND date IS NOT NULL
), totals AS (
    SELECT {{_province_alias_expr}} AS province, {{_dmy_date_expr}} AS date, max(TRY_CAST(rtrim(v, '*') AS BIGINT)) AS value
    FROM (SELECT nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Recovered' AND row_idx = 3), 'date_recovered')], ''), 'NA') AS d, nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Recovered' AND row_idx = 3), 'province')], ''), 'NA') AS province, nullif(nullif(cells[list_position((SELECT cells FROM sheet_grid WHERE sheet = 'Recovered' AND row_idx = 3), 'cumulative_recovered')], ''), 'NA') AS v
          FROM sheet_grid WHERE sheet = 'Recovered' AND row_idx > 3) GROUP BY 1, 2
), increases AS (
    SELECT province, date, value - lag(value) OVER (PARTITION BY province ORDER BY date) AS count, value AS cumsum
    FROM totals WHERE province IS NOT NULL AND date IS NOT NULL
), counted AS (
    SELECT kind AS dataset, province, date, 'all' AS age, count(*) AS count FROM placed GROUP BY ALL
    UNION ALL SELECT kind || '_by_age', raw_province, date, band, count(*) FROM placed GROUP BY ALL
), summed AS (
    SELECT *, sum(count) OVER (PARTITION BY dataset, province, age ORDER BY date) AS cumsum FROM counted
    UNION ALL SELECT 'recovered', province, date, 'all', count, cumsum FROM increases WHERE count > 0
)
SELECT dataset, s.province, date, strftime(date, '%Y-%m-%d') AS date_str,
       date_diff('day', min(date) OVER (PARTITION BY dataset, s.province), date) AS num_days, age, count, cumsum,
       CASE WHEN age = 'all' THEN count / nullif(p.population, 0) * 1000000 END AS count_per_MM,
       CASE WHEN age = 'all' THEN cumsum / nullif(p.population, 0) * 1000000 END AS cumsum_per_MM
FROM summed s LEFT JOIN pop p ON s.province = p.province
