-- Country populations: first cell (footnotes removed) and the 2019 figure of
-- each data row of the id="main" table on the latest country page, plus the
-- fixed extra entities, with the carved-out territory taken from its parent.
-- Spanned cells on this page only cover middle columns, so the 2019 figure is
-- the second cell from the end of every row.
WITH page AS (
    SELECT html FROM population_pages
    WHERE url = 'https://wiki.example/List_of_countries_by_population'
    ORDER BY fetched_at DESC, page_id DESC
    LIMIT 1
), tbl AS (
    SELECT regexp_extract(html, '<table id="main"[^>]*>(.*?)</table>', 1, 's') AS t FROM page
), tr AS (
    SELECT unnest(regexp_extract_all(t, '<tr[^>]*>(.*?)</tr>', 1, 's')) AS r FROM tbl
), cells AS (
    SELECT list_transform(
               regexp_extract_all(r, '<t[dh][^>]*>(.*?)</t[dh]>', 1, 's'),
               lambda x: regexp_replace(regexp_replace(x, '<[^>]*>', '', 'g'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')
           ) AS c
    FROM tr
    WHERE regexp_matches(r, '<td')
), page_rows AS (
    SELECT
        regexp_replace(regexp_replace(c[1], '\[.+\]', '', 's'), '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS country,
        CASE WHEN regexp_full_match(replace(c[-2], ',', ''), '[+-]?[0-9]+')
             THEN TRY_CAST(replace(c[-2], ',', '') AS BIGINT) END AS population
    FROM cells
), all_rows AS (
    SELECT * FROM page_rows
    UNION ALL
    SELECT * FROM (VALUES ('MV Coral Lantern', 2811::BIGINT), ('SS Northwind', 1467::BIGINT),
                          ('Sundar Strip', 3902115::BIGINT), ('Kelsia', 1644302::BIGINT)) v(country, population)
)
SELECT country,
       CASE WHEN country = 'Drovania' THEN population - 1644302 ELSE population END AS population
FROM all_rows
