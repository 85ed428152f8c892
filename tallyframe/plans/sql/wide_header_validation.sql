-- Layout of the three wide feeds: day columns after the first four, gaps, NULL cells.
WITH feeds AS (
    SELECT * FROM (VALUES ('confirmed', 'world_confirmed'), ('deaths', 'world_deaths'), ('recovered', 'world_recovered')) v(feed, tbl)
), cols AS (
    SELECT table_name AS tbl, column_name,
           CASE WHEN regexp_full_match(column_name, 'd_[0-9]{4}_[0-9]{2}_[0-9]{2}')
                THEN CAST(try_strptime(substr(column_name, 3), '%Y_%m_%d') AS DATE) END AS d
    FROM information_schema.columns
    WHERE table_name IN ('world_confirmed', 'world_deaths', 'world_recovered') AND ordinal_position > 4
), layout AS (
    SELECT tbl, count(d)::INTEGER AS n_day_columns, (count(*) - count(d))::INTEGER AS n_bad_names,
           min(d) AS first_date, max(d) AS last_date,
           (date_diff('day', min(d), max(d)) + 1 - count(DISTINCT d))::INTEGER AS n_missing_days
    FROM cols GROUP BY tbl
), nrows AS (
    SELECT 'world_confirmed' AS tbl, count(*)::BIGINT AS n_rows FROM world_confirmed
    UNION ALL SELECT 'world_deaths', count(*) FROM world_deaths
    UNION ALL SELECT 'world_recovered', count(*) FROM world_recovered
), nulls AS (
    SELECT 'world_confirmed' AS tbl, count(*) FILTER (WHERE v IS NULL)::BIGINT AS n_null_cells
    FROM world_confirmed UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
    UNION ALL
    SELECT 'world_deaths', count(*) FILTER (WHERE v IS NULL)
    FROM world_deaths UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
    UNION ALL
    SELECT 'world_recovered', count(*) FILTER (WHERE v IS NULL)
    FROM world_recovered UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
)
SELECT f.feed, r.n_rows, l.n_day_columns, l.n_bad_names, l.first_date, l.last_date, l.n_missing_days, n.n_null_cells
FROM feeds f JOIN layout l ON f.tbl = l.tbl JOIN nrows r ON f.tbl = r.tbl JOIN nulls n ON f.tbl = n.tbl
