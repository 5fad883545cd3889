WITH readings AS (
    SELECT monitor_id, camera_id, t FROM typed_passages WHERE t IS NOT NULL
), cameras AS (
    SELECT DISTINCT monitor_id, camera_id
    FROM camera_registry WHERE monitor_id <> '' AND camera_id <> ''
), marks AS (
    SELECT * FROM readings SEMI JOIN cameras USING (monitor_id, camera_id)
    UNION SELECT *, (SELECT min(t) FROM readings) FROM cameras
    UNION SELECT *, (SELECT max(t) FROM readings) FROM cameras
), pauses AS (
    SELECT monitor_id, camera_id, t AS silent_from,
           lead(t) OVER (PARTITION BY monitor_id, camera_id ORDER BY t) AS silent_until,
           date_diff('second', silent_from, silent_until) AS silent_seconds
    FROM marks
)
SELECT *, (
    SELECT count(*) FROM readings r
    WHERE r.monitor_id = o.monitor_id AND r.t > o.silent_from AND r.t < o.silent_until
) AS station_rows
FROM (SELECT * FROM pauses WHERE silent_seconds > 86400) o
