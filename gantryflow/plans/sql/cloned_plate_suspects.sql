SELECT car, count(*) AS conflicts, min(gap) AS least_seconds, arg_min(t_before, seq) AS first_time,
       arg_min(station_before, seq) AS from_station, arg_min(monitor_id, seq) AS to_station
FROM track_rows WHERE station_before <> monitor_id AND gap <= 10
GROUP BY car HAVING conflicts >= 2
