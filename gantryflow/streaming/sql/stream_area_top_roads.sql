SELECT window_start, area_id,
       row_number() OVER (
           PARTITION BY window_start, area_id ORDER BY car_count DESC, road_id
       )::INTEGER AS place,
       area_name, road_id, car_count
FROM (
    SELECT time_bucket(INTERVAL 15 MINUTE, received_at) AS window_start, area_id, area_name,
           road_id, count(*) AS car_count
    FROM feed_fields JOIN areas USING (area_id) WHERE is_record AND road_id <> '' GROUP BY ALL
)
QUALIFY place <= 3
