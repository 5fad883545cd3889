SELECT monitor_id, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS car_count, sum(kmh)::BIGINT AS speed_sum, avg(kmh) AS avg_speed
FROM (
    SELECT *, time_bucket(INTERVAL 10 SECOND, received_at) - to_seconds(unnest(range(0, 60, 10)))
           AS window_start
    FROM feed_fields WHERE monitor_id <> '' AND kmh IS NOT NULL
)
GROUP BY monitor_id, window_start
