-- The probability of every current reading.
SELECT node_id, date, reading_id, 1 / (1 + exp(-logit)) AS prob
FROM current_readings JOIN node_day_logits USING (node_id, date)
