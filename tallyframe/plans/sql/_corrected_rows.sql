-- Rows of a wide table "wide" by day, gaps filled and later falls carried back.
SELECT row_id, country_region, province_state, latitude, longitude, date,
       min(known) OVER (PARTITION BY row_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS total
FROM (
    SELECT * EXCLUDE (day, v), CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date,
           coalesce(last_value(v IGNORE NULLS) OVER (PARTITION BY row_id ORDER BY day), 0) AS known
    FROM (SELECT row_number() OVER () AS row_id, * FROM wide) w
          UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
) k
