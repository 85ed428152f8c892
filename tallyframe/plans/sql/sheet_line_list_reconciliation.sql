-- Numbers on which the spreadsheet and the line lists disagree.
WITH raw AS (
    SELECT 'sheet_cases' AS side, case_id AS id, date_report AS date, province, health_region, age, sex, NULL AS loaded_at FROM sheet_cases
    UNION ALL SELECT 'case_lines' AS side, case_id AS id, date_report AS date, province, health_region, age, sex, loaded_at AS loaded_at FROM case_lines
    UNION ALL SELECT 'sheet_deaths' AS side, death_id AS id, date_death_report AS date, province, health_region, age, sex, NULL AS loaded_at FROM sheet_deaths
    UNION ALL SELECT 'death_lines' AS side, death_id AS id, date_death_report AS date, province, health_region, age, sex, loaded_at AS loaded_at FROM death_lines
), trimmed AS (
    SELECT side, id, loaded_at, trim(coalesce(date, '')) AS date, trim(coalesce(province, '')) AS province,
           trim(coalesce(health_region, '')) AS health_region, trim(coalesce(age, '')) AS age, trim(coalesce(sex, '')) AS sex
    FROM raw
), bare AS (
    SELECT * REPLACE ({{_province_alias_expr}} AS province) FROM trimmed
), met AS (
    SELECT 'cases' AS list, coalesce(s.id, l.id) AS record_id, s.id IS NOT NULL AS in_sheet, l.id IS NOT NULL AS in_lines,
           [s.date <> l.date, s.province <> l.province, s.health_region <> l.health_region, s.age <> l.age, s.sex <> l.sex] AS differs
    FROM (SELECT * FROM bare WHERE side = 'sheet_cases') s
    FULL JOIN (SELECT * FROM bare WHERE side = 'case_lines' QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1) l ON s.id = l.id
    UNION ALL
    SELECT 'deaths' AS list, coalesce(s.id, l.id) AS record_id, s.id IS NOT NULL AS in_sheet, l.id IS NOT NULL AS in_lines,
           [s.date <> l.date, s.province <> l.province, s.health_region <> l.health_region, s.age <> l.age, s.sex <> l.sex] AS differs
    FROM (SELECT * FROM bare WHERE side = 'sheet_deaths') s
    FULL JOIN (SELECT * FROM bare WHERE side = 'death_lines' QUALIFY row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC) = 1) l ON s.id = l.id
), summed AS (
    SELECT list, record_id, bool_or(in_sheet) AS in_sheet, bool_or(in_lines) AS in_lines, count(*) FILTER (in_sheet) AS n_sheet_rows,
           [bool_or(differs[1]), bool_or(differs[2]), bool_or(differs[3]), bool_or(differs[4]), bool_or(differs[5])] AS differs
    FROM met GROUP BY list, record_id
)
SELECT list, record_id,
       CASE WHEN NOT in_sheet THEN 'missing_in_sheet' WHEN NOT in_lines THEN 'missing_in_lines' ELSE 'differs' END AS status, n_sheet_rows,
       CASE WHEN in_sheet AND in_lines THEN
           list_filter([CASE WHEN differs[1] THEN 'date' END, CASE WHEN differs[2] THEN 'province' END, CASE WHEN differs[3] THEN 'health_region' END,
                        CASE WHEN differs[4] THEN 'age' END, CASE WHEN differs[5] THEN 'sex' END], lambda x: x IS NOT NULL)
       ELSE [] END AS fields
FROM summed WHERE NOT in_sheet OR NOT in_lines OR differs[1] OR differs[2] OR differs[3] OR differs[4] OR differs[5]
