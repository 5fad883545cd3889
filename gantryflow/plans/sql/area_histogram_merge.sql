WITH packable AS (SELECT * FROM passages WHERE regexp_full_match(monitor_id, '[^|=]+'))
SELECT area_id, string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id) AS monitor_infos,
       count(*) AS station_count, sum(n)::BIGINT AS car_count,
       (SELECT count(DISTINCT (action_date, road_id)) FROM packable p
        WHERE p.area_id IS NOT DISTINCT FROM c.area_id) AS merged_count
FROM (SELECT area_id, monitor_id, count(*) AS n FROM packable GROUP BY ALL) c
GROUP BY area_id
