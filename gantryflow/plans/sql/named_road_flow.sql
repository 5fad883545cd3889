SELECT road_key, sum(n)::BIGINT AS car_count, count(*) FILTER (monitor_id <> '') AS station_count,
       coalesce(string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id)
                FILTER (monitor_id <> ''), '') AS monitor_infos
FROM (
    SELECT coalesce(area_name, 'null') || ':' || coalesce(road_id, 'null') AS road_key,
           monitor_id, count(*) AS n
    FROM passages JOIN areas USING (area_id) GROUP BY ALL
)
GROUP BY road_key
