-- The latest row of every death record.
SELECT death_id, case_id, date_death_report, province, health_region, age, sex, death_source, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY death_id ORDER BY loaded_at DESC) AS rn FROM death_lines) x
WHERE rn = 1
