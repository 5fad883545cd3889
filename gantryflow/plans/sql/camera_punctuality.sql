SELECT monitor_id, camera_id, count(*) AS records,
       count(*) FILTER (delay > 600) AS too_late, count(*) FILTER (delay < -60) AS too_early,
       min(delay) AS least_delay_seconds, max(delay) AS greatest_delay_seconds
FROM (SELECT *, date_diff('microsecond', t, received_at) / 1e6 AS delay FROM feed_fields)
WHERE is_record AND t IS NOT NULL AND monitor_id <> '' AND camera_id <> ''
GROUP BY monitor_id, camera_id
