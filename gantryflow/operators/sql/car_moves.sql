SELECT car, station_before AS from_station, monitor_id AS to_station,
       t_before AS depart_time, t AS arrive_time, gap AS duration
FROM track_rows
WHERE station_before <> monitor_id AND gap BETWEEN 1 AND 1800
