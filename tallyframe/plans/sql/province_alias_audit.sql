-- Every raw province spelling with canonical name, row counts and population presence.
WITH pop AS {{province_population}},
c AS (SELECT province, count(*)::BIGINT AS n FROM case_lines GROUP BY province),
d AS (SELECT province, count(*)::BIGINT AS n FROM death_lines GROUP BY province),
raw AS (
    SELECT coalesce(c.province, d.province) AS province, coalesce(c.n, 0) AS n_case_rows, coalesce(d.n, 0) AS n_death_rows
    FROM c FULL OUTER JOIN d ON c.province IS NOT DISTINCT FROM d.province
)
SELECT raw.province AS province_raw,
       (SELECT {{_province_alias_expr}} FROM (SELECT raw.province AS province)) AS province,
       n_case_rows, n_death_rows,
       EXISTS (SELECT 1 FROM pop WHERE pop.province = (SELECT {{_province_alias_expr}} FROM (SELECT raw.province AS province))) AS has_population
FROM raw
