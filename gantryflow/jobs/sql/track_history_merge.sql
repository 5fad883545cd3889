WITH visits AS (
    SELECT car, monitor_id, t, min(found_in) AS least_source, max(found_in) AS greatest_source
    FROM (
        SELECT car, monitor_id, t, 'archive' AS found_in FROM archive_entries WHERE t IS NOT NULL
        UNION ALL
        SELECT car, monitor_id, t, 'passages' FROM sightings
    )
    GROUP BY ALL
)
SELECT car,
       string_agg(monitor_id || '=' || strftime(t, '%Y-%m-%d %H:%M:%S'), '|' ORDER BY t, monitor_id)
           AS track,
       count(*) AS visit_count, min(t) AS first_time, max(t) AS last_time,
       CASE WHEN min(least_source) = max(greatest_source) THEN min(least_source) ELSE 'both' END
           AS origin
FROM visits GROUP BY car
