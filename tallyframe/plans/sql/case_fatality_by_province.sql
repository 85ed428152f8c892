-- Placed deaths per placed case for each province.
WITH c AS (SELECT province_name AS province, count(*)::BIGINT AS n FROM {{_placed_cases}} p GROUP BY 1),
d AS (SELECT province_name AS province, count(*)::BIGINT AS n FROM {{_placed_deaths}} p GROUP BY 1)
SELECT coalesce(c.province, d.province) AS province, coalesce(c.n, 0)::BIGINT AS cases, coalesce(d.n, 0)::BIGINT AS deaths,
       coalesce(d.n, 0) / nullif(coalesce(c.n, 0), 0) AS cfr
FROM c FULL OUTER JOIN d ON c.province = d.province
