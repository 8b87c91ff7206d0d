-- The fire probability of every node on every date of the ten years.
SELECT *, 1 / (1 + exp(-logit)) AS prob FROM node_day_logits SEMI JOIN period_days USING (date)
