WITH winners AS (
    SELECT nullif(action_date, '') AS action_date, monitor_id, camera_id, car, action_time,
           nullif(speed, '') AS speed, nullif(road_id, '') AS road_id, nullif(area_id, '') AS area_id
    FROM feed_fields
    WHERE is_record AND monitor_id <> '' AND camera_id <> '' AND car <> '' AND action_time <> ''
    QUALIFY row_number() OVER (
        PARTITION BY monitor_id, camera_id, car, action_time
        ORDER BY received_at DESC, message_id DESC
    ) = 1
)
SELECT *, 'kept' AS origin
FROM passages ANTI JOIN winners USING (monitor_id, camera_id, car, action_time)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN passages USING (monitor_id, camera_id, car, action_time)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN passages USING (monitor_id, camera_id, car, action_time)
