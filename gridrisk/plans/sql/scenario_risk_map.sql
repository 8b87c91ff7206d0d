-- One day's map under every scenario.
SELECT temp_offset, humidity_offset, node_id,
       1 / (1 + exp(-logit - temp_offset * per_degree - humidity_offset * per_point)) AS prob
FROM node_day_logits JOIN scenarios ON date = '2023-07-15'
