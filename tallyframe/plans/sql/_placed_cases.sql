-- Case rows with a province and a valid report date; aliased province.
SELECT * FROM (
    SELECT c.*, {{_province_alias_expr}} AS province_name,
           (SELECT {{_dmy_date_expr}} FROM (SELECT c.date_report AS d)) AS date
    FROM case_lines c
) x WHERE province_name IS NOT NULL AND date IS NOT NULL
