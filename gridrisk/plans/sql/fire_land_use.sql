-- Each fire with the pixel under it.
SELECT event_id, row_idx, col_idx, code, land_use
FROM fire_events LEFT JOIN point_land_use ON kind = 'fire' AND id = event_id
