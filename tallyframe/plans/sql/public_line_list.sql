-- Released cases, coarsened in five rounds until five cases share their values.
WITH c1 AS (
    SELECT {{_province_alias_expr}} AS province, date_trunc('month', date)::DATE AS month, {{_age_band_expr}} AS age, sex, health_region
    FROM (SELECT *, regexp_extract(age, '[0-9]+') AS digits, (SELECT {{_dmy_date_expr}} FROM (SELECT u.date_report AS d)) AS date
          FROM {{case_line_upsert}} u) x
), r1 AS (SELECT *, count(*) OVER (PARTITION BY province, month, age, sex, health_region) AS n FROM c1),
r2 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY province, month, age, sex) AS n FROM r1 WHERE n < 5),
r3 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY province, month, age) AS n FROM r2 WHERE n < 5),
r4 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY province, month) AS n FROM r3 WHERE n < 5),
r5 AS (SELECT * EXCLUDE (n), count(*) OVER (PARTITION BY province) AS n FROM r4 WHERE n < 5)
SELECT 1 AS round, province, month, age, sex, health_region FROM r1 WHERE n >= 5
UNION ALL SELECT 2, province, month, age, sex, NULL FROM r2 WHERE n >= 5
UNION ALL SELECT 3, province, month, age, NULL, NULL FROM r3 WHERE n >= 5
UNION ALL SELECT 4, province, month, NULL, NULL, NULL FROM r4 WHERE n >= 5
UNION ALL SELECT 5, province, NULL, NULL, NULL, NULL FROM r5 WHERE n >= 5
