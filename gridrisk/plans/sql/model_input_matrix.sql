-- Standardised inputs and 0/1 land use, both learned from the complete training rows.
WITH scales AS (
    SELECT feature, position, avg(value) AS center,
           if(min(value) < max(value), stddev_pop(value), 1) AS spread
    FROM predictor_values JOIN model_inputs USING (feature)
    WHERE complete AND split = 'train' GROUP BY ALL),
known AS (
    SELECT list(DISTINCT land_use ORDER BY land_use) AS labels
    FROM split_samples WHERE complete AND split = 'train')
SELECT target, sample_id, split, numbers || [(label = land_use)::DOUBLE FOR label IN labels] inputs
FROM (SELECT target, sample_id, split, land_use,
             list((value - center) / spread ORDER BY position) AS numbers
      FROM predictor_values JOIN scales USING (feature) WHERE complete GROUP BY ALL), known
