WITH seen AS (
    SELECT monitor_id, count(DISTINCT nullif(camera_id, '')) AS seen_count, count(*) AS car_count
    FROM passages GROUP BY monitor_id
), registered AS (
    SELECT monitor_id, count(*) AS registered_count, count(*) FILTER (unseen) AS unseen_count,
           coalesce(string_agg(camera_id, ',' ORDER BY camera_id) FILTER (unseen), '') AS unseen_ids
    FROM (
        SELECT *, NOT EXISTS (
            SELECT 1 FROM passages p WHERE p.monitor_id = r.monitor_id AND p.camera_id = r.camera_id
        ) AS unseen
        FROM camera_registry r WHERE monitor_id <> '' AND camera_id <> ''
    )
    GROUP BY monitor_id
)
SELECT monitor_id,
       CASE WHEN seen.car_count IS NULL THEN 'silent'
            WHEN seen.seen_count = registered_count THEN 'normal' ELSE 'abnormal' END AS state,
       registered_count,
       coalesce(seen.seen_count, 0) AS seen_count,
       coalesce(seen.car_count, 0) AS car_count,
       CASE WHEN state = 'normal' THEN 0 ELSE unseen_count END AS missing_count,
       CASE WHEN state = 'normal' THEN '' ELSE unseen_ids END AS missing_cameras
FROM registered LEFT JOIN seen USING (monitor_id)
