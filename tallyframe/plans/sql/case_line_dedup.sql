-- Distinct case rows.
SELECT DISTINCT case_id, date_report, province, health_region, age, sex, travel_yn, travel_history_country,
       locally_acquired, case_source, additional_info, loaded_at
FROM case_lines
