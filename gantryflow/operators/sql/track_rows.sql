-- Each car's sightings in order, with the row before.
SELECT car, monitor_id, t,
       row_number() OVER track AS seq,
       lag(monitor_id) OVER track AS station_before,
       lag(t) OVER track AS t_before,
       date_diff('second', lag(t) OVER track, t) AS gap
FROM sightings
WINDOW track AS (PARTITION BY car ORDER BY t, monitor_id)
