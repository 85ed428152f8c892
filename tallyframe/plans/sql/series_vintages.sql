-- Daily case counts per province as known at each month's end, compared with the month before.
WITH stamps AS (
    SELECT DISTINCT last_day(CAST(timezone('UTC', loaded_at) AS DATE)) AS vintage FROM case_lines
), known AS (
    SELECT v.vintage, c.case_id, c.province, c.date_report,
           row_number() OVER (PARTITION BY v.vintage, c.case_id ORDER BY c.loaded_at DESC) AS rn
    FROM stamps v JOIN case_lines c ON CAST(timezone('UTC', c.loaded_at) AS DATE) <= v.vintage
), placed AS (
    SELECT vintage, {{_province_alias_expr}} AS province, (SELECT {{_dmy_date_expr}} FROM (SELECT k.date_report AS d)) AS date
    FROM known k WHERE rn = 1
), counted AS (
    SELECT vintage, province, date, count(*) AS count FROM placed WHERE province IS NOT NULL AND date IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT v.vintage, p.province, p.date, coalesce(c.count, 0) AS count
    FROM stamps v CROSS JOIN (SELECT DISTINCT province, date FROM counted) p LEFT JOIN counted c USING (vintage, province, date)
), changes AS (
    SELECT *, count - coalesce(lag(count) OVER (PARTITION BY province, date ORDER BY vintage), 0) AS change FROM grid
)
SELECT vintage, province, date, count, change FROM changes WHERE change <> 0
