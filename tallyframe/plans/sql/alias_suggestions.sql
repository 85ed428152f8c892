-- Population-table names that raw names without one may stand for. Names are plain ASCII here.
WITH known AS (
    SELECT 'country' AS level, country AS name FROM {{country_population}} c UNION SELECT 'province', province FROM {{province_population}} p
), raw AS (
    SELECT 'country' AS level, country_region AS raw_name FROM world_confirmed UNION ALL SELECT 'country', country_region FROM world_deaths
    UNION ALL SELECT 'country', country_region FROM world_recovered
    UNION ALL SELECT 'province', province FROM case_lines UNION ALL SELECT 'province', province FROM death_lines
), unknown AS (
    SELECT level, raw_name, count(*)::BIGINT AS n_rows, regexp_extract_all(lower(raw_name), '[\p{L}\p{Nd}]+') AS words
    FROM raw WHERE raw_name IS NOT NULL AND (level, raw_name) NOT IN (SELECT (level, name) FROM known WHERE name IS NOT NULL) GROUP BY ALL
), own AS (
    SELECT level, name AS suggestion, regexp_extract_all(lower(name), '[\p{L}\p{Nd}]+') AS own_words FROM known WHERE name IS NOT NULL
), pairs AS (
    SELECT *, array_to_string(list_sort(words), ' ') AS a, array_to_string(list_sort(own_words), ' ') AS b, levenshtein(a, b) AS distance,
           CASE WHEN a = b THEN 1
                WHEN len(own_words) > 1 AND array_to_string(words, '') = array_to_string(list_transform(own_words, lambda w: w[1]), '') THEN 2
                WHEN distance * 3 <= greatest(length(a), length(b)) THEN 3 END AS rank
    FROM unknown JOIN own USING (level) WHERE len(words) > 0 AND len(own_words) > 0
), best AS (
    SELECT *, CASE rank WHEN 3 THEN distance END::INTEGER AS edits FROM pairs WHERE rank IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY level, raw_name ORDER BY rank, CASE rank WHEN 3 THEN distance END) = 1
)
SELECT u.level, u.raw_name, b.suggestion, CASE b.rank WHEN 1 THEN 'words' WHEN 2 THEN 'initials' WHEN 3 THEN 'spelling' ELSE 'none' END AS match, b.edits, u.n_rows
FROM unknown u LEFT JOIN best b USING (level, raw_name)
