-- Strict dd-MM-yyyy date of a "d" text value, NULL unless a real date.
CASE WHEN regexp_full_match(d, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN CAST(try_strptime(d, '%d-%m-%Y') AS DATE) END
