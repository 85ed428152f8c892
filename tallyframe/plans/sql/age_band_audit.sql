-- Every distinct raw age text of both line lists with its band and row count.
WITH ages AS (
    SELECT age FROM case_lines UNION ALL SELECT age FROM death_lines
), counted AS (
    SELECT age, count(*)::BIGINT AS n_rows FROM ages GROUP BY age
)
SELECT age AS age_raw, {{_age_band_expr}} AS band, n_rows
FROM (SELECT *, regexp_extract(age, '[0-9]+') AS digits FROM counted) x
