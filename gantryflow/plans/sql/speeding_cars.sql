SELECT car, vehicle_type, count(*) AS sightings, count(*) FILTER (kmh >= 120) AS fast_sightings,
       count(DISTINCT t::DATE) FILTER (kmh >= 120) AS fast_days, max(kmh) AS top_speed
FROM (SELECT car, monitor_id, t, max(kmh) AS kmh FROM sightings WHERE kmh IS NOT NULL GROUP BY ALL)
LEFT JOIN vehicles USING (car)
GROUP BY car, vehicle_type HAVING fast_sightings >= 3
