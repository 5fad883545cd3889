WITH cameras AS (
    SELECT DISTINCT monitor_id, camera_id
    FROM camera_registry WHERE monitor_id <> '' AND camera_id <> ''
), marks AS (
    SELECT monitor_id, camera_id, mark, bool_or(heard) AS recovered
    FROM (
        SELECT monitor_id, camera_id, received_at AS mark, true AS heard
        FROM feed_fields JOIN cameras USING (monitor_id, camera_id) WHERE is_record
        UNION ALL SELECT *, (SELECT min(received_at) FROM passage_feed), false FROM cameras
        UNION ALL SELECT *, (SELECT max(received_at) FROM passage_feed), false FROM cameras
    )
    GROUP BY ALL
)
SELECT monitor_id, camera_id,
       lag(mark) OVER (PARTITION BY monitor_id, camera_id ORDER BY mark) AS silent_from,
       mark AS silent_until, recovered
FROM marks QUALIFY silent_until > silent_from + INTERVAL 1800 SECOND
