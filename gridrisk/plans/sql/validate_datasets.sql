-- The verdicts of all checks on the four datasets.
WITH raster AS (
    SELECT h.dtype = 'uint8' AS dtype, p.blanks = 0 AS no_missing, (h.epsg = 4326) IS TRUE AS crs,
           (abs(h.west - g.west) < 0.5 AND abs(h.west + p.width * res_x - g.east) < 0.5
            AND abs(h.north - p.height * res_y - g.south) < 0.5
            AND abs(h.north - g.north) < 0.5) IS TRUE AS bounds
    FROM raster_headers AS h, grid_box AS g,
         (SELECT count(*) FILTER (code = 0) AS blanks,
                 max(row_idx) + 1 AS height, max(col_idx) + 1 AS width
          FROM land_use_pixels) AS p
    WHERE h.raster = 'land_use'),
figures AS (
    SELECT count(*) > 0 AS row_count, true AS "columns",
           count(*) FILTER (municipality_id IS NULL OR population IS NULL OR gdp_per_capita IS NULL
                            OR infrastructure_density IS NULL) = 0 AS no_missing,
           count(*) FILTER (population <= 0) = 0 AS population,
           count(*) FILTER (gdp_per_capita <= 0) = 0 AS gdp_per_capita,
           count(*) FILTER (infrastructure_density <= 0) = 0 AS infrastructure_density,
           count(DISTINCT municipality_id) = count(*) AS unique_ids
    FROM statistic_rows)
SELECT 'climate' AS dataset, check_name, passed FROM validate_climate
UNION ALL SELECT 'fire_events', check_name, passed FROM validate_fire_events
UNION ALL SELECT 'land_use', * FROM raster UNPIVOT (passed FOR check_name IN (COLUMNS(*)))
UNION ALL SELECT 'socioeconomic', * FROM figures UNPIVOT (passed FOR check_name IN (COLUMNS(*)))
