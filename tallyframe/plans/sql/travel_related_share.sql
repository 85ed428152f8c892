-- Weekly share of placed cases reporting travel, per province.
SELECT province_name AS province, date_trunc('week', date)::DATE AS week_start,
       count(*)::BIGINT AS n_cases, count(*) FILTER (WHERE travel_yn = '1')::BIGINT AS n_travel,
       count(*) FILTER (WHERE travel_yn = '1') / count(*) AS travel_share
FROM {{_placed_cases}} p
GROUP BY 1, 2
