WITH flagged AS (
    SELECT car, t, monitor_id, row_number() OVER track AS seq,
           coalesce(t - lag(t) OVER track > INTERVAL 1800 SECOND, true) AS opens
    FROM punctual_records WHERE car <> '' AND monitor_id <> ''
    WINDOW track AS (PARTITION BY car ORDER BY t, monitor_id)
)
SELECT car, min(t) AS start_time, max(t) AS end_time, arg_min(monitor_id, seq) AS origin,
       arg_max(monitor_id, seq) AS destination, count(*) AS readings
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY car ORDER BY seq) AS n FROM flagged)
GROUP BY car, n
