SELECT action_date,
       CASE WHEN coalesce(monitor_id, '') = '' THEN 'no_station' WHEN t IS NULL THEN 'bad_time'
            WHEN kmh IS NULL THEN 'bad_speed' ELSE 'ok' END AS status,
       count(*) AS row_count, min(t) AS first_time, max(t) AS last_time,
       sum(kmh)::BIGINT AS speed_sum
FROM typed_passages GROUP BY ALL
