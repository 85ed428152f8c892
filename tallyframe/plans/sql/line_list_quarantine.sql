-- Case rows with a missing or invalid report date, or no province.
SELECT case_id, date_report, province, loaded_at,
       CASE WHEN date IS NULL THEN 'bad_date' ELSE 'no_province' END AS reason
FROM (SELECT c.*, (SELECT {{_dmy_date_expr}} FROM (SELECT c.date_report AS d)) AS date FROM case_lines c) x
WHERE date IS NULL OR province IS NULL
