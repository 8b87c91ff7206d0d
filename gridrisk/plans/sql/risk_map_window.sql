-- The maps of thirty consecutive days.
SELECT date, node_id, (date - DATE '2020-07-01')::INT AS frame, matched_date, prob
FROM node_day_risk WHERE date BETWEEN '2020-07-01' AND '2020-07-30'
