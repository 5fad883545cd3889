WITH cameras AS (
    SELECT monitor_id, camera_id,
           coalesce(r.n, 0) AS registry_rows, coalesce(p.n, 0) AS passage_count,
           CASE WHEN p.n IS NULL THEN 'silent'
                WHEN r.n IS NULL THEN 'unregistered' ELSE 'reporting' END AS state
    FROM (SELECT monitor_id, camera_id, count(*) AS n FROM camera_registry GROUP BY ALL) r
    FULL JOIN (SELECT monitor_id, camera_id, count(*) AS n FROM passages GROUP BY ALL) p
        USING (monitor_id, camera_id)
)
SELECT *, bool_and(state = 'reporting') OVER (PARTITION BY monitor_id) AS station_matches
FROM cameras WHERE monitor_id <> '' AND camera_id <> ''
