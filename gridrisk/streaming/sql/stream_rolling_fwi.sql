-- The seven-day means and both indices on each node's last day.
SELECT * FROM rolling_climate_grid JOIN fwi_grid USING (node_id, date)
QUALIFY date = max(date) OVER (PARTITION BY node_id)
