SELECT monitor_id, slot_start, slot_start + INTERVAL 5 MINUTE AS slot_end,
       sum(n)::BIGINT AS passage_count, count(DISTINCT car) AS distinct_cars,
       string_agg(car || '=' || strftime(t, '%Y-%m-%d %H:%M:%S'), '|' ORDER BY t, car) AS cars
FROM (
    SELECT monitor_id, time_bucket(INTERVAL 5 MINUTE, t) AS slot_start, t, car, count(*) AS n
    FROM sightings GROUP BY ALL
)
GROUP BY monitor_id, slot_start
