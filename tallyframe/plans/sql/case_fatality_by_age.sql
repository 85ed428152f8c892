-- Placed deaths per placed case for each age band.
WITH c AS (SELECT {{_age_band_expr}} AS age, count(*)::BIGINT AS n
           FROM (SELECT *, regexp_extract(age, '[0-9]+') AS digits FROM {{_placed_cases}} p) x GROUP BY 1),
d AS (SELECT {{_age_band_expr}} AS age, count(*)::BIGINT AS n
      FROM (SELECT *, regexp_extract(age, '[0-9]+') AS digits FROM {{_placed_deaths}} p) x GROUP BY 1)
SELECT coalesce(c.age, d.age) AS age, coalesce(c.n, 0)::BIGINT AS cases, coalesce(d.n, 0)::BIGINT AS deaths,
       coalesce(d.n, 0) / nullif(coalesce(c.n, 0), 0) AS cfr
FROM c FULL OUTER JOIN d ON c.age = d.age
