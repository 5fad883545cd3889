WITH flagged AS (
    SELECT *, row_number() OVER track AS seq,
           coalesce(t - lag(t) OVER track > INTERVAL 1800 SECOND, true) AS opens
    FROM sightings SEMI JOIN areas USING (area_id)
    WINDOW track AS (PARTITION BY car ORDER BY t, monitor_id, area_id)
), journeys AS (
    SELECT car, arg_min(area_id, seq) AS origin_area, arg_max(area_id, seq) AS destination_area,
           hour(min(t))::INTEGER AS start_hour, date_diff('second', min(t), max(t)) AS duration
    FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY car ORDER BY seq) AS n FROM flagged)
    GROUP BY car, n HAVING count(DISTINCT monitor_id) > 1
)
SELECT origin_area, destination_area, start_hour, count(*) AS trips, count(DISTINCT car) AS cars,
       avg(duration) AS avg_seconds
FROM journeys GROUP BY ALL
