-- Typed columns of a cumulative_feed row.
health_region, province, metric,
CASE WHEN regexp_full_match(report_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
     THEN CAST(try_strptime(report_date, '%d-%m-%Y') AS DATE) END AS date,
CASE WHEN regexp_full_match(CASE WHEN ends_with(cumulative, '*') THEN left(cumulative, length(cumulative) - 1) ELSE cumulative END, '[+-]?[0-9]+')
     THEN TRY_CAST(CASE WHEN ends_with(cumulative, '*') THEN left(cumulative, length(cumulative) - 1) ELSE cumulative END AS BIGINT) END AS value,
ends_with(cumulative, '*') AS revised,
loaded_at
