-- Every feature with its polygons, null unless it is complete Polygon or MultiPolygon JSON.
SELECT feature_id, municipality_id,
       CASE body ->> 'type'
           WHEN 'Polygon' THEN [try_cast(body -> 'coordinates' AS DOUBLE[][][])]
           WHEN 'MultiPolygon' THEN try_cast(body -> 'coordinates' AS DOUBLE[][][][])
       END AS shape
FROM (SELECT *, try_cast(geometry AS JSON) AS body FROM municipalities)
