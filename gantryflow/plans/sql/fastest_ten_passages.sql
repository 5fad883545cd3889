SELECT * FROM (
    SELECT monitor_id,
           row_number() OVER (
               PARTITION BY monitor_id
               ORDER BY kmh DESC, action_date NULLS FIRST, camera_id NULLS FIRST, car NULLS FIRST,
                        action_time NULLS FIRST, road_id NULLS FIRST
           )::INTEGER AS place,
           b.place AS station_place, kmh AS speed, action_date, camera_id, car, action_time, road_id
    FROM typed_passages JOIN station_speed_bands b USING (monitor_id)
    WHERE b.place <= 5 AND kmh IS NOT NULL
)
WHERE place <= 10
