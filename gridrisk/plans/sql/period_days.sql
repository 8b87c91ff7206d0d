-- Every calendar day of the ten years.
SELECT unnest(generate_series(DATE '2014-01-01', DATE '2023-12-31', INTERVAL 1 DAY))::DATE AS date
