-- The Cases sheet as a table of strings named by its header row.
SELECT cells[1] AS case_id, cells[2] AS provincial_case_id, cells[3] AS age, cells[4] AS sex,
       cells[5] AS health_region, cells[6] AS province, cells[7] AS country, cells[8] AS date_report,
       cells[9] AS report_week, cells[10] AS travel_yn, cells[11] AS travel_history_country,
       cells[12] AS locally_acquired, cells[13] AS case_source, cells[14] AS additional_info,
       cells[15] AS additional_source, cells[16] AS method_note
FROM sheet_grid WHERE sheet = 'Cases' AND row_idx > 3
