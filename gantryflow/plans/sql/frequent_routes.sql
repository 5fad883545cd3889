WITH RECURSIVE numbered AS MATERIALIZED (SELECT * FROM track_rows), driven AS (
    SELECT car, seq, 1 AS route_length, monitor_id AS route FROM numbered
    UNION ALL
    SELECT n.car, n.seq, route_length + 1, route || ',' || monitor_id
    FROM driven d JOIN numbered n ON n.car = d.car AND n.seq = d.seq + 1
    WHERE route_length < 5 AND monitor_id <> station_before AND gap <= 1800
)
SELECT route_length,
       row_number() OVER (PARTITION BY route_length ORDER BY count(*) DESC, route)::INTEGER AS place,
       route, count(*) AS matches, count(DISTINCT car) AS cars
FROM driven WHERE route_length > 1 GROUP BY route_length, route QUALIFY place <= 20
