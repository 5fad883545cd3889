SELECT car, trip_no, min(t) AS start_time, max(t) AS end_time, arg_min(monitor_id, seq) AS origin,
       arg_max(monitor_id, seq) AS destination, count(*) AS passage_count,
       string_agg(monitor_id, ',' ORDER BY seq) FILTER (opens OR monitor_id <> station_before)
           AS route
FROM (
    SELECT *, coalesce(gap > 1800, true) AS opens,
           sum(opens::INTEGER) OVER (PARTITION BY car ORDER BY seq)::INTEGER AS trip_no
    FROM track_rows
)
GROUP BY car, trip_no
