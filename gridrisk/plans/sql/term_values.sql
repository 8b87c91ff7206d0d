-- The unscaled value of every term of either saved model in every complete row.
SELECT target, sample_id, split, feature AS term, value FROM predictor_values WHERE complete
UNION ALL
SELECT target, sample_id, split, term, term IN ('intercept', 'land_use_' || land_use)
FROM split_samples
JOIN (SELECT term FROM risk_model UNION SELECT unnest(features) FROM area_model)
  ON complete AND (term = 'intercept' OR starts_with(term, 'land_use_'))
