-- Replaying the loads gives the full province case series.
SELECT * FROM {{province_cases_series}} s
