-- The saved classifier's probability for every complete row.
SELECT target, sample_id, split,
       1 / (1 + exp(-list_sum(list(weight * (value - center) / spread ORDER BY term)))) AS prob
FROM term_values JOIN risk_model USING (term) GROUP BY ALL
