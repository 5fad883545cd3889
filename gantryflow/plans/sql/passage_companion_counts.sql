SELECT monitor_id, t AS event_time, car, count(other) AS companions,
       first(other ORDER BY later_by DESC, other) FILTER (later_by < 0) AS car_ahead,
       min(-later_by) FILTER (later_by < 0) AS seconds_behind
FROM (SELECT DISTINCT monitor_id, t, car FROM sightings)
LEFT JOIN near_sightings USING (monitor_id, t, car)
GROUP BY monitor_id, t, car
