-- Tiles change how the pixel under a fire is found, not which it is.
SELECT * FROM fire_land_use
