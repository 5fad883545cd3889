WITH legs AS (
    SELECT area_id, monitor_id, t, lead(t) OVER track AS next_t,
           lead(monitor_id) OVER track AS next_station, lead(area_id) OVER track AS next_area
    FROM sightings
    WHERE area_id IN (SELECT area_id FROM areas)
    WINDOW track AS (PARTITION BY car ORDER BY t, monitor_id, area_id)
), marks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, t), next_t, INTERVAL 5 MINUTE)) AS mark_time
    FROM legs
    WHERE next_station <> monitor_id AND date_diff('second', t, next_t) BETWEEN 1 AND 1800
)
SELECT area_id, mark_time, count(*) AS cars, count(*) FILTER (next_area <> area_id) AS leaving_cars,
       count(*) / sum(count(*)) OVER (PARTITION BY mark_time) AS city_share
FROM marks
WHERE mark_time >= t
GROUP BY area_id, mark_time
