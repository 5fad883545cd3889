WITH slow AS (
    SELECT monitor_id, time_bucket(INTERVAL 5 MINUTE, received_at) AS slot,
           count(*) AS n, sum(kmh) AS kmh_sum
    FROM feed_fields WHERE is_record AND monitor_id <> '' AND kmh >= 0
    GROUP BY ALL HAVING avg(kmh) < 30
)
SELECT monitor_id, min(slot) AS episode_start, max(slot) + INTERVAL 5 MINUTE AS episode_end,
       sum(n)::BIGINT AS car_count, sum(kmh_sum) / sum(n) AS avg_speed
FROM (
    SELECT *, slot - to_minutes(5 * row_number() OVER (PARTITION BY monitor_id ORDER BY slot)) AS run
    FROM slow
)
GROUP BY monitor_id, run HAVING count(*) >= 2
