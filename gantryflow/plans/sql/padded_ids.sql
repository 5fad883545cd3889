WITH padded AS (
    SELECT repeat('0', 4 - length(p.monitor_id)) || nullif(p.monitor_id, '') AS monitor_id,
           repeat('0', 5 - length(p.camera_id)) || nullif(p.camera_id, '') AS camera_id,
           repeat('0', 2 - length(p.area_id)) || nullif(p.area_id, '') AS area_id,
           length(p.monitor_id) BETWEEN 1 AND 3 OR length(p.camera_id) BETWEEN 1 AND 4
               OR length(p.area_id) = 1 AS repaired
    FROM passages p
)
SELECT monitor_id, camera_id, area_id, count(*) AS passage_count,
       count(*) FILTER (repaired) AS repaired_count,
       EXISTS (SELECT 1 FROM camera_registry r
               WHERE r.monitor_id = p.monitor_id AND r.camera_id = p.camera_id) AS is_registered
FROM padded p GROUP BY monitor_id, camera_id, area_id
