-- The reading with the highest id per node and date.
SELECT * FROM present_readings
QUALIFY row_number() OVER (PARTITION BY node_id, date ORDER BY reading_id DESC) = 1
