-- Each fire with the municipality around it.
SELECT event_id, feature_id, municipality_id, population, gdp_per_capita, infrastructure_density
FROM fire_events LEFT JOIN point_municipality ON kind = 'fire' AND id = event_id
LEFT JOIN first_statistics USING (municipality_id)
