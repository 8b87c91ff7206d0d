-- The cube is unchanged by its way through NetCDF files.
SELECT * EXCLUDE (reading_id) FROM climate_cube_build
