-- Final confirmed, death and recovery totals per country.
WITH c AS (SELECT country, arg_max(cumsum, date) AS v FROM {{world_cases_series}} a GROUP BY country),
d AS (SELECT country, arg_max(cumsum, date) AS v FROM {{world_deaths_series}} b GROUP BY country),
r AS (SELECT country, arg_max(cumsum, date) AS v FROM {{world_recovered_series}} e GROUP BY country),
k AS (SELECT country FROM c UNION SELECT country FROM d UNION SELECT country FROM r)
SELECT k.country, c.v AS confirmed, d.v AS deaths, r.v AS recovered, d.v / nullif(c.v, 0) AS deaths_per_confirmed
FROM k LEFT JOIN c ON k.country = c.country LEFT JOIN d ON k.country = d.country LEFT JOIN r ON k.country = r.country
