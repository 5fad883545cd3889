SELECT car AS car_a, other AS car_b, count(*) AS shared_stations,
       string_agg(monitor_id, ',' ORDER BY monitor_id) AS stations
FROM (SELECT DISTINCT car, other, monitor_id FROM near_sightings WHERE car < other)
GROUP BY car, other HAVING count(*) >= 3
