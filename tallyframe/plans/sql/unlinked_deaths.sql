-- Latest death records with no case number or an unknown one.
SELECT death_id, case_id,
       CASE WHEN case_id IS NULL THEN 'no_case_id' ELSE 'unknown_case' END AS reason
FROM {{death_line_upsert}} u
WHERE case_id IS NULL OR case_id NOT IN (SELECT case_id FROM case_lines WHERE case_id IS NOT NULL)
