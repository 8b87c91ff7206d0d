-- Every fire report, with null for NaN.
SELECT event_id, date, if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon,
       if(isnan(burned_area_ha), NULL, burned_area_ha) AS burned_area_ha,
       duration_days, ignition_cause, reported_at
FROM fire_events
