-- The feature table is unchanged by its way through CSV files.
SELECT * FROM labelled_features
