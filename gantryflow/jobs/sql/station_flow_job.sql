SELECT task_id,
       row_number() OVER (PARTITION BY task_id ORDER BY count(*) DESC, monitor_id)::INTEGER AS place,
       monitor_id, count(*) AS car_count, count(DISTINCT nullif(camera_id, '')) AS camera_count,
       camera_count = registered AS is_normal
FROM task_passages
JOIN (
    SELECT monitor_id, count(*) AS registered FROM camera_registry
    WHERE monitor_id <> '' AND camera_id <> '' GROUP BY monitor_id
) USING (monitor_id)
WHERE task_type = 'station_flow'
GROUP BY task_id, top_num, monitor_id, registered
QUALIFY place <= top_num
