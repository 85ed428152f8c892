-- After the whole stream: placed case rows per province and report day.
SELECT province, date, count FROM {{province_cases_series}} s
