-- Each municipality's pixels per land use.
SELECT municipality_id, land_use, count(*) AS pixels,
       count(*) / sum(count(*)) OVER (PARTITION BY municipality_id) AS share
FROM pixel_municipality GROUP BY municipality_id, land_use
