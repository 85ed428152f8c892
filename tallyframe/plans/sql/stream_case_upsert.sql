-- After the whole stream: the latest row of every case.
SELECT * FROM {{case_line_upsert}} u
