WITH roads AS (
    SELECT task_id, area_id, road_id, sum(n)::BIGINT AS car_count,
           coalesce(string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id)
                    FILTER (monitor_id <> ''), '') AS monitor_infos
    FROM (
        SELECT task_id, area_id, road_id, monitor_id, count(*) AS n
        FROM task_passages WHERE task_type = 'area_top_roads' GROUP BY ALL
    )
    GROUP BY task_id, area_id, road_id
)
SELECT task_id, area_id,
       row_number() OVER (
           PARTITION BY task_id, area_id ORDER BY car_count DESC, road_id NULLS LAST
       )::INTEGER AS place,
       area_name, road_id, car_count, monitor_infos,
       CASE WHEN car_count > 170 THEN 'A LEVEL' WHEN car_count > 160 THEN 'B LEVEL'
            WHEN car_count > 150 THEN 'C LEVEL' ELSE 'D LEVEL' END AS flow_level
FROM roads JOIN areas USING (area_id)
QUALIFY place <= 3
