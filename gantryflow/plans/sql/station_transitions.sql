SELECT *, matches / from_count AS rate
FROM (
    SELECT station_before AS from_station, monitor_id AS to_station, count(*) AS matches,
           count(DISTINCT car) AS cars
    FROM track_rows GROUP BY ALL
)
JOIN (SELECT monitor_id AS from_station, count(*) AS from_count FROM sightings GROUP BY ALL)
    USING (from_station)
