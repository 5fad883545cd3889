WITH presence AS (
    SELECT task_id, car, count(*) AS n, min(t) AS t FROM scene_passages WHERE car <> '' GROUP BY ALL
)
SELECT a.task_id AS task_a, b.task_id AS task_b, a.car, a.n AS passages_a, b.n AS passages_b,
       a.t AS first_time_a, b.t AS first_time_b
FROM presence a JOIN presence b ON a.car = b.car AND a.task_id < b.task_id
