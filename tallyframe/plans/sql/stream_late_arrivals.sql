-- Rows per UTC load day and aliased province, late rows and rows with unusable dates.
WITH r AS (
    SELECT CAST(timezone('UTC', c.loaded_at) AS DATE) AS load_day,
           {{_province_alias_expr}} AS province_name,
           (SELECT {{_dmy_date_expr}} FROM (SELECT c.date_report AS d)) AS date
    FROM case_lines c
)
SELECT load_day, province_name AS province, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE date IS NOT NULL AND date_diff('day', date, load_day) > 7)::BIGINT AS n_late,
       count(*) FILTER (WHERE date IS NULL)::BIGINT AS n_bad_date
FROM r GROUP BY load_day, province_name
