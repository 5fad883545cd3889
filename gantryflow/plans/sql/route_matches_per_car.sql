SELECT task_id, car, arg_min(n, step) AS starts, max(step) AS deepest_step,
       arg_max(n, step) AS deepest_matches, max(step) = len(route) AS completed
FROM (SELECT task_id, car, route, step, count(*) AS n FROM route_prefix_matches GROUP BY ALL)
GROUP BY task_id, car, route
