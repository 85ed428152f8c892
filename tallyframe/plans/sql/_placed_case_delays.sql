-- Placed case rows with their reporting delay in days.
SELECT province_name AS province, date,
       date_diff('day', date, CAST(timezone('UTC', loaded_at) AS DATE))::BIGINT AS delay
FROM {{_placed_cases}} p
