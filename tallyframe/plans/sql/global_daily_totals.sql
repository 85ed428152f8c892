-- Worldwide cumulative and new confirmed cases per day column.
WITH long AS (
    SELECT CAST(strptime(substr(day, 3), '%Y_%m_%d') AS DATE) AS date, v
    FROM (SELECT * FROM world_confirmed) w
          UNPIVOT INCLUDE NULLS (v FOR day IN (COLUMNS('^d_[0-9]{4}_[0-9]{2}_[0-9]{2}$')))
), totals AS (
    SELECT date, coalesce(sum(v), 0)::BIGINT AS cumsum FROM long GROUP BY date
)
SELECT date, coalesce(cumsum - lag(cumsum) OVER (ORDER BY date), 0)::BIGINT AS count, cumsum FROM totals
