SELECT message_id,
       CASE WHEN r.is_record IS NULL THEN 'bad_shape' WHEN monitor_id = '' THEN 'no_station'
            WHEN t IS NULL THEN 'bad_time' WHEN kmh IS NULL THEN 'bad_speed' ELSE 'ok' END AS status,
       nullif(action_date, '') AS action_date, nullif(monitor_id, '') AS monitor_id,
       nullif(camera_id, '') AS camera_id, nullif(car, '') AS car, t AS action_time, kmh AS speed,
       nullif(road_id, '') AS road_id, nullif(area_id, '') AS area_id
FROM passage_feed LEFT JOIN (SELECT * FROM feed_fields WHERE is_record) r USING (message_id)
