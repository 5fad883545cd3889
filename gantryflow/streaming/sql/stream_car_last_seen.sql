SELECT car, t AS last_time, message_id, monitor_id, camera_id,
       min(t) OVER (PARTITION BY car) AS first_time, count(*) OVER (PARTITION BY car) AS readings
FROM feed_fields
WHERE is_record AND car <> '' AND monitor_id <> '' AND t <= received_at + INTERVAL 60 SECOND
QUALIFY row_number() OVER (PARTITION BY car ORDER BY t DESC, message_id DESC) = 1
