-- The map of one summer day.
SELECT node_id, lat, lon, date, matched_date, prob FROM node_day_risk WHERE date = '2020-07-15'
