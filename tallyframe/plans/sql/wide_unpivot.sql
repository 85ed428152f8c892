-- The confirmed matrix as long rows, one per source row and day column.
SELECT province_state, country_region, CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date, v AS cumsum
FROM (SELECT * EXCLUDE (latitude, longitude) FROM world_confirmed) w
     UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
