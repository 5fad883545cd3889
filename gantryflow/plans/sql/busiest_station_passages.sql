WITH ranked AS (
    SELECT monitor_id, row_number() OVER (ORDER BY count(*) DESC, monitor_id)::INTEGER AS place
    FROM passages
    WHERE monitor_id IN (
        SELECT monitor_id FROM camera_registry WHERE monitor_id <> '' AND camera_id <> ''
    )
    GROUP BY monitor_id
)
SELECT place, action_date, monitor_id, camera_id, car, action_time, speed, road_id
FROM passages JOIN ranked USING (monitor_id) WHERE place <= 5
