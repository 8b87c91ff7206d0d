-- The first row of statistics per municipality.
SELECT * EXCLUDE (row_id) FROM statistic_rows
WHERE municipality_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY municipality_id ORDER BY row_id) = 1
