WITH flagged AS (
    SELECT *, coalesce(t - lag(t) OVER (PARTITION BY car, monitor_id ORDER BY t)
                       > INTERVAL 5 SECOND, true) AS opens
    FROM sightings
)
SELECT car, monitor_id, min(t) AS first_time, max(t) AS last_time, count(*) AS readings,
       max(kmh) AS top_speed
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY car, monitor_id ORDER BY t) AS n FROM flagged)
GROUP BY car, monitor_id, n
