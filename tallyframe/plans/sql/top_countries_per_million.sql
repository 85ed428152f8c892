-- The ten countries with the highest confirmed cases per million at their latest change.
WITH s AS {{world_cases_series}},
latest AS (
    SELECT country, max(date) AS date, arg_max(cumsum, date) AS cumsum, arg_max(cumsum_per_MM, date) AS cumsum_per_MM
    FROM s GROUP BY country
)
SELECT (row_number() OVER (ORDER BY cumsum_per_MM DESC, country ASC))::INTEGER AS rank,
       country, date, cumsum, cumsum_per_MM
FROM latest WHERE cumsum_per_MM IS NOT NULL
ORDER BY rank LIMIT 10
