-- The saved classifier's weights, ranked by size.
SELECT term AS feature, weight AS coefficient,
       if(weight > 0, 'raises', if(weight < 0, 'lowers', 'none')) AS direction,
       (row_number() OVER (ORDER BY abs(weight) DESC, term))::INT AS rank
FROM risk_model WHERE term != 'intercept'
