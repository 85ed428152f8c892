-- Product-limit estimate of the risk of death by days since report, per age band.
WITH c AS (
    SELECT case_id, date, {{_age_band_expr}} AS age_band
    FROM (SELECT case_id, age, regexp_extract(age, '[0-9]+') AS digits, (SELECT {{_dmy_date_expr}} FROM (SELECT u.date_report AS d)) AS date
          FROM {{case_line_upsert}} u) x WHERE date IS NOT NULL
), d AS (
    SELECT * FROM (SELECT case_id, (SELECT {{_dmy_date_expr}} FROM (SELECT u.date_death_report AS d)) AS date FROM {{death_line_upsert}} u) x
    WHERE date IS NOT NULL
), finish AS (SELECT max(date) AS day FROM (SELECT date FROM c UNION ALL SELECT date FROM d)),
followed AS (
    SELECT c.age_band AS age, greatest(0, date_diff('day', c.date, coalesce(f.date, (SELECT day FROM finish)))) AS day, f.date IS NOT NULL AS died
    FROM c LEFT JOIN (SELECT case_id, min(date) AS date FROM d GROUP BY case_id) f USING (case_id)
), deaths AS (SELECT age, day, count(*) AS deaths FROM followed WHERE died GROUP BY age, day),
risks AS (
    SELECT e.age, e.day, e.deaths, count(*) AS at_risk FROM deaths e JOIN followed f ON f.age = e.age AND f.day >= e.day GROUP BY ALL
)
SELECT age, day::BIGINT AS day, at_risk, deaths, 1 - product(1 - deaths / at_risk) OVER (PARTITION BY age ORDER BY day) AS risk FROM risks
