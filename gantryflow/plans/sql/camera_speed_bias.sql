WITH compared AS (
    SELECT monitor_id, camera_id,
           kmh - avg(kmh) OVER (
               PARTITION BY monitor_id, date_trunc('hour', t) ORDER BY camera_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
           ) AS excess
    FROM typed_passages
    WHERE t IS NOT NULL AND monitor_id <> '' AND camera_id <> '' AND kmh BETWEEN 0 AND 259
)
SELECT monitor_id, camera_id, count(excess) AS readings, avg(excess) AS bias_kmh
FROM compared GROUP BY monitor_id, camera_id HAVING readings >= 30
