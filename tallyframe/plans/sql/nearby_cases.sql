-- Every place of the confirmed feed with the past week's new cases within 1,000 km.
WITH wide AS (SELECT * FROM world_confirmed WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
corrected AS {{_corrected_rows}},
place AS (
    SELECT {{_country_alias_expr}} AS country, province_state, latitude, longitude,
           (sum(total) FILTER (date = (SELECT max(date) FROM corrected))
            - sum(total) FILTER (date = (SELECT max(date) - 7 FROM corrected)))::BIGINT AS new_cases
    FROM corrected GROUP BY ALL
)
SELECT a.*, count(*)::BIGINT AS n_places, sum(b.new_cases)::BIGINT AS nearby_cases
FROM place a JOIN place b
  ON 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
       + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 1000
GROUP BY ALL
