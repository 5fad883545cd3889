WITH home AS (
    SELECT monitor_id, area_id FROM passages WHERE area_id IS NOT NULL
    GROUP BY monitor_id, area_id
    QUALIFY row_number() OVER (PARTITION BY monitor_id ORDER BY count(*) DESC, area_id) = 1
), flows AS (
    SELECT monitor_id, coalesce(string_agg(DISTINCT camera, ',' ORDER BY camera), '') AS camera_ids,
           count(DISTINCT camera) AS camera_count, count(*) AS car_count
    FROM (SELECT monitor_id, nullif(camera_id, '') AS camera FROM passages WHERE monitor_id <> '')
    GROUP BY monitor_id
)
SELECT monitor_id, area_id, area_name, camera_ids, camera_count, car_count
FROM flows LEFT JOIN home USING (monitor_id) LEFT JOIN areas USING (area_id)
