-- The twenty largest readable features.
SELECT (row_number() OVER (ORDER BY round(area, 9) DESC, feature_id))::INT AS rank,
       feature_id, municipality_id, area, centroid_lon, centroid_lat
FROM boundary_geojson_ingest WHERE readable
QUALIFY rank <= 20
