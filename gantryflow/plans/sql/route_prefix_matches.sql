-- One row per task, track position and step whose prefix is spelled from that position on.
WITH ahead AS (
    SELECT task_id, car, route,
           list(monitor_id) OVER (PARTITION BY task_id, car ORDER BY t, monitor_id
                                  ROWS BETWEEN CURRENT ROW AND len(route) FOLLOWING) AS stations
    FROM task_passages
    WHERE task_type = 'route_conversion' AND route IS NOT NULL
      AND t IS NOT NULL AND car <> '' AND monitor_id <> ''
)
SELECT task_id, car, route, step::INTEGER AS step
FROM (SELECT *, generate_subscripts(route, 1) AS step FROM ahead WHERE stations[1] = route[1])
WHERE stations[1:step] = route[1:step]
