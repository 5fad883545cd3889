WITH counted AS (
    SELECT task_id, route, step, count(*) AS n FROM route_prefix_matches GROUP BY ALL
)
SELECT a.task_id, a.step + 1 AS step, array_to_string(a.route[1:a.step + 1], ',') AS prefix,
       coalesce(b.n, 0) AS matches, a.n AS previous_matches,
       ((200 * matches + a.n) // (2 * a.n)) / 100 AS rate
FROM counted a LEFT JOIN counted b ON b.task_id = a.task_id AND b.step = a.step + 1
WHERE a.step < len(a.route)
