"""Readers and writers: source tables, output tables, CSV, GeoJSON, GeoTIFF and NetCDF."""
