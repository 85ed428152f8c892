-- Province populations: second cell and third cell from the end of each data
-- row of the first "wikitable sortable" table on the latest province page.
WITH page AS (
    SELECT html FROM population_pages
    WHERE url = 'https://wiki.example/Population_by_province'
    ORDER BY fetched_at DESC, page_id DESC
    LIMIT 1
), tbl AS (
    SELECT regexp_extract(html, '<table class="wikitable sortable"[^>]*>(.*?)</table>', 1, 's') AS t FROM page
), tr AS (
    SELECT unnest(regexp_extract_all(t, '<tr[^>]*>(.*?)</tr>', 1, 's')) AS r FROM tbl
), cells AS (
    SELECT list_transform(
               regexp_extract_all(r, '<t[dh][^>]*>(.*?)</t[dh]>', 1, 's'),
               lambda x: regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
           ) AS c
    FROM tr
    WHERE regexp_matches(r, '<td')
)
SELECT
    c[2] AS province,
    CASE WHEN regexp_full_match(replace(c[-3], ',', ''), '[+-]?[0-9]+')
         THEN TRY_CAST(replace(c[-3], ',', '') AS BIGINT) END AS population
FROM cells
