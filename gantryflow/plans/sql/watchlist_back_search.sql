SELECT plate, count(car) AS passage_count, count(DISTINCT monitor_id) AS station_count,
       min(t) AS first_time, max(t) AS last_time,
       last(monitor_id ORDER BY t, monitor_id) AS last_station
FROM current_watchlist LEFT JOIN sightings ON car = plate
GROUP BY plate
