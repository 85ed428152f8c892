-- Placed cases per province, age band and raw sex.
SELECT province, age, sex, count(*)::BIGINT AS n_cases
FROM (
    SELECT province_name AS province, {{_age_band_expr}} AS age, sex
    FROM (SELECT *, regexp_extract(age, '[0-9]+') AS digits FROM {{_placed_cases}} p) x
) y
GROUP BY province, age, sex
