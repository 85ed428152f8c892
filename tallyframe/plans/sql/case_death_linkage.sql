-- Each latest death tied to the latest version of its case.
WITH d AS (
    SELECT death_id, case_id, (SELECT {{_dmy_date_expr}} FROM (SELECT u.date_death_report AS d)) AS death_date,
           {{_province_alias_expr}} AS death_province
    FROM {{death_line_upsert}} u
), c AS (
    SELECT case_id, (SELECT {{_dmy_date_expr}} FROM (SELECT u.date_report AS d)) AS case_date,
           {{_province_alias_expr}} AS case_province
    FROM {{case_line_upsert}} u
)
SELECT d.death_id, d.case_id, c.case_date, d.death_date,
       date_diff('day', c.case_date, d.death_date)::BIGINT AS days_to_death,
       c.case_province = d.death_province AS same_province
FROM d JOIN c ON d.case_id = c.case_id
