-- Age band of a row with columns "age" and "digits" (first run of digits).
CASE
    WHEN age IS NULL OR age = 'Not Reported' THEN 'N/A'
    WHEN age IN ('<20', '20-29', '30-39', '40-49', '50-59', '60-69', '70-79', '80-89', '90-99', '100-109', '110-119') THEN age
    WHEN digits = '' THEN 'N/A'
    WHEN length(ltrim(digits, '0')) > 3 THEN 'N/A'
    WHEN CAST(digits AS INTEGER) < 20 THEN '<20'
    WHEN starts_with(age, '<') THEN
        CASE WHEN CAST(digits AS INTEGER) // 10 - 1 < 2 THEN '<20'
             WHEN CAST(digits AS INTEGER) // 10 - 1 <= 11
             THEN CAST(CAST(digits AS INTEGER) // 10 - 1 AS VARCHAR) || '0-' || CAST(CAST(digits AS INTEGER) // 10 - 1 AS VARCHAR) || '9'
             ELSE 'N/A' END
    ELSE
        CASE WHEN CAST(digits AS INTEGER) // 10 <= 11
             THEN CAST(CAST(digits AS INTEGER) // 10 AS VARCHAR) || '0-' || CAST(CAST(digits AS INTEGER) // 10 AS VARCHAR) || '9'
             ELSE 'N/A' END
END
