-- Every node's land use, municipality and statistics, with medians in the gaps.
SELECT n.*, land_use, m.municipality_id,
       coalesce(s.population,
                (SELECT median(population) FROM statistic_rows)) AS population,
       coalesce(s.gdp_per_capita,
                (SELECT median(gdp_per_capita) FROM statistic_rows)) AS gdp_per_capita,
       coalesce(s.infrastructure_density,
                (SELECT median(infrastructure_density) FROM statistic_rows)) AS infrastructure_density,
       s.population IS NULL OR s.gdp_per_capita IS NULL OR s.infrastructure_density IS NULL AS filled
FROM indexed_nodes AS n
LEFT JOIN point_land_use AS l ON l.kind = 'node' AND l.id = node_id
LEFT JOIN point_municipality AS m ON m.kind = 'node' AND m.id = node_id
LEFT JOIN first_statistics AS s USING (municipality_id)
