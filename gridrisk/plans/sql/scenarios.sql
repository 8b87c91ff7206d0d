-- The 35 combinations of warming and drying.
SELECT warming::INT AS temp_offset, drying::INT AS humidity_offset
FROM range(5) AS a (warming), range(-30, 1, 5) AS b (drying)
