-- Pixels per code, for every code in the raster or in its legend.
WITH pairs AS (
    SELECT unnest(words) AS pair, generate_subscripts(words, 1) AS position
    FROM (SELECT regexp_split_to_array(classes, '\s+') AS words
          FROM raster_headers WHERE raster = 'land_use')),
legend AS (
    SELECT try_cast(split_part(pair, '=', 1) AS INT) AS code,
           arg_max(pair[strpos(pair, '=') + 1:], position) AS label
    FROM pairs WHERE pair SIMILAR TO '-?\d+=.+' AND code IS NOT NULL GROUP BY code)
SELECT code, coalesce(label, 'unknown') AS label, coalesce(n, 0) AS pixels,
       coalesce(n, 0) / (SELECT nullif(count(*), 0) FROM land_use_pixels) AS share
FROM legend FULL JOIN (SELECT code, count(*) AS n FROM land_use_pixels GROUP BY code) USING (code)
