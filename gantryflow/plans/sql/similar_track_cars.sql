WITH used AS MATERIALIZED (
    SELECT car, monitor_id, count(*) OVER (PARTITION BY car) AS size
    FROM (SELECT DISTINCT car, monitor_id FROM passages WHERE car <> '' AND monitor_id <> '')
    QUALIFY size >= 5
)
SELECT a.car AS car_a, b.car AS car_b, count(*) AS shared_stations,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM used a JOIN used b ON a.monitor_id = b.monitor_id AND a.car < b.car
GROUP BY a.car, b.car, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
