SELECT task_id, car,
       string_agg(monitor_id || '=' || action_time, '|' ORDER BY t, monitor_id, action_time) AS track,
       count(*) AS passage_count, count(DISTINCT monitor_id) AS station_count,
       min(t) AS first_time, max(t) AS last_time
FROM task_passages
WHERE task_type = 'car_tracking' AND t IS NOT NULL AND car <> '' AND monitor_id <> ''
GROUP BY task_id, car
