-- Daily new and running case totals over all placed case rows.
WITH counted AS (
    SELECT date, count(*)::BIGINT AS count FROM {{_placed_cases}} p GROUP BY date
)
SELECT date, strftime(date, '%Y-%m-%d') AS date_str,
       date_diff('day', min(date) OVER (), date)::BIGINT AS num_days, count,
       sum(count) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumsum
FROM counted
