-- The latest row of every case.
SELECT case_id, date_report, province, health_region, age, sex, travel_yn, travel_history_country,
       locally_acquired, case_source, additional_info, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY loaded_at DESC) AS rn FROM case_lines) x
WHERE rn = 1
