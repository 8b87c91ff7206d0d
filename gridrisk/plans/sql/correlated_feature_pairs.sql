-- The pairs of predictors whose absolute correlation exceeds 0.7.
SELECT feature_a, feature_b, r, 1 - abs(r) AS distance,
       CASE WHEN abs(r) > 0.9 THEN 90 WHEN abs(r) > 0.8 THEN 80 ELSE 70 END AS band
FROM feature_correlation_matrix WHERE feature_a < feature_b AND abs(r) > 0.7
