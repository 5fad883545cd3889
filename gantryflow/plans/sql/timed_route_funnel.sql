WITH RECURSIVE visits AS MATERIALIZED (
    SELECT DISTINCT task_id, car, route, monitor_id, t FROM task_passages
    WHERE task_type = 'route_conversion' AND t IS NOT NULL AND car <> '' AND monitor_id <> ''
      AND list_contains(route, monitor_id)
), reached AS (
    SELECT task_id, car, 1 AS step, t AS started, t FROM visits WHERE monitor_id = route[1]
    UNION
    SELECT task_id, car, step + 1, started, v.t
    FROM reached r JOIN visits v USING (task_id, car)
    WHERE v.monitor_id = v.route[step + 1] AND v.t > r.t AND v.t <= started + INTERVAL 1800 SECOND
), steps AS (
    SELECT task_id, generate_subscripts(route, 1)::INTEGER AS step, unnest(route) AS monitor_id
    FROM task_parameters
    WHERE task_type = 'route_conversion' AND start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT *, cars / nullif(lag(cars) OVER (PARTITION BY task_id ORDER BY step), 0) AS rate
FROM (
    SELECT task_id, step, monitor_id, count(DISTINCT car) AS cars
    FROM steps LEFT JOIN reached USING (task_id, step) GROUP BY ALL
)
