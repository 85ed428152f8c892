-- Fields that differ between consecutive versions of a record.
WITH cases AS (
    SELECT DISTINCT * FROM (
    SELECT case_id AS id, loaded_at, 'date_report' AS field, CAST(date_report AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'province' AS field, CAST(province AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'health_region' AS field, CAST(health_region AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'age' AS field, CAST(age AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'sex' AS field, CAST(sex AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'travel_yn' AS field, CAST(travel_yn AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'travel_history_country' AS field, CAST(travel_history_country AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'locally_acquired' AS field, CAST(locally_acquired AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'case_source' AS field, CAST(case_source AS VARCHAR) AS v FROM case_lines
    UNION ALL SELECT case_id AS id, loaded_at, 'additional_info' AS field, CAST(additional_info AS VARCHAR) AS v FROM case_lines
    )
), deaths AS (
    SELECT DISTINCT * FROM (
    SELECT death_id AS id, loaded_at, 'case_id' AS field, CAST(case_id AS VARCHAR) AS v FROM death_lines
    UNION ALL SELECT death_id AS id, loaded_at, 'date_death_report' AS field, CAST(date_death_report AS VARCHAR) AS v FROM death_lines
    UNION ALL SELECT death_id AS id, loaded_at, 'province' AS field, CAST(province AS VARCHAR) AS v FROM death_lines
    UNION ALL SELECT death_id AS id, loaded_at, 'health_region' AS field, CAST(health_region AS VARCHAR) AS v FROM death_lines
    UNION ALL SELECT death_id AS id, loaded_at, 'age' AS field, CAST(age AS VARCHAR) AS v FROM death_lines
    UNION ALL SELECT death_id AS id, loaded_at, 'sex' AS field, CAST(sex AS VARCHAR) AS v FROM death_lines
    UNION ALL SELECT death_id AS id, loaded_at, 'death_source' AS field, CAST(death_source AS VARCHAR) AS v FROM death_lines
    )
), versions AS (
    SELECT 'cases' AS list, * FROM cases UNION ALL SELECT 'deaths', * FROM deaths
), pairs AS (
    SELECT *, lag(v) OVER w AS old_value, lag(loaded_at) OVER w AS previous_loaded_at
    FROM versions WINDOW w AS (PARTITION BY list, id, field ORDER BY loaded_at)
)
SELECT list, id AS record_id, loaded_at, previous_loaded_at, field, old_value, v AS new_value
FROM pairs WHERE previous_loaded_at IS NOT NULL AND old_value IS DISTINCT FROM v
