-- The cover changes how the municipality around a fire is found, not which it is.
SELECT * FROM fire_municipality
