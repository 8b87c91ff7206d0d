-- Per delivery, the normals in which it inserted or replaced a reading, rebuilt from all so far.
WITH arrivals AS (
    SELECT *, greatest(date_trunc('month', received_at)::DATE, DATE '2023-07-01') AS arrival
    FROM present_readings),
states AS (
    SELECT moment, arrivals.*, min(arrival) OVER (PARTITION BY moment, node_id, date) AS earliest
    FROM arrivals JOIN (SELECT DISTINCT arrival AS moment FROM arrivals) ON arrival <= moment
    QUALIFY row_number() OVER (PARTITION BY moment, node_id, date ORDER BY reading_id DESC) = 1)
SELECT if(moment < DATE '2023-08-01', 'initial', strftime(moment, '%Y-%m')) AS delivery,
       node_id, month(date)::INT AS month,
       count_if(earliest = moment)::BIGINT AS inserted,
       count_if(earliest < moment AND arrival = moment)::BIGINT AS replaced,
       count(*) AS days,
       avg(temperature) AS temperature,
       avg(humidity) AS humidity,
       avg(wind_speed) AS wind_speed,
       avg(precipitation) AS precipitation,
       avg(ndvi) AS ndvi
FROM states GROUP BY ALL HAVING inserted + replaced > 0
