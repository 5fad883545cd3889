SELECT count(*) FILTER (state = 'normal') AS normal_stations,
       coalesce(sum(registered_count - missing_count), 0)::BIGINT AS normal_cameras,
       count(*) FILTER (state <> 'normal') AS abnormal_stations,
       coalesce(sum(missing_count), 0)::BIGINT AS abnormal_cameras,
       coalesce(string_agg(monitor_id || ':' || missing_cameras, '~' ORDER BY monitor_id)
                FILTER (state <> 'normal'), '') AS abnormal_infos
FROM station_health_detail
