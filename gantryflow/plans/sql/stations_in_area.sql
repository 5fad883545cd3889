WITH readings AS (
    SELECT * FROM task_passages WHERE task_type = 'area_stations' AND monitor_id <> ''
), home AS (
    SELECT task_id, monitor_id, area_id FROM readings WHERE area_id IS NOT NULL
    GROUP BY task_id, monitor_id, area_id
    QUALIFY row_number() OVER (PARTITION BY task_id, monitor_id ORDER BY count(*) DESC, area_id) = 1
), flows AS (
    SELECT task_id, monitor_id, wanted_area,
           count(DISTINCT nullif(camera_id, '')) AS camera_count, count(*) AS car_count
    FROM readings GROUP BY ALL
)
SELECT task_id, monitor_id, area_id, area_name, camera_count, car_count
FROM flows JOIN home USING (task_id, monitor_id) JOIN areas USING (area_id)
WHERE area_name = wanted_area
