-- Rows, distinct readings and their flaws per day of arrival.
SELECT received_at::DATE AS received_day, count(*) AS n_rows, count(DISTINCT reading_id) AS readings,
       count(DISTINCT reading_id) FILTER (received_at::DATE - date > 1) AS late,
       count(DISTINCT reading_id) FILTER (
           temperature + humidity + wind_speed + precipitation + ndvi IS NULL) AS incomplete,
       count(DISTINCT reading_id) FILTER (
           temperature <= -30 OR temperature >= 60 OR humidity NOT BETWEEN 0 AND 100
           OR abs(ndvi) > 1 OR precipitation < 0 OR wind_speed < 0) AS out_of_range
FROM present_readings GROUP BY received_day
