SELECT car, seq, monitor_id, t AS event_time, station_before AS previous_station,
       gap AS gap_seconds
FROM track_rows
