WITH in_trips AS (
    SELECT *, sum(coalesce(gap > 1800, true)::INT) OVER (PARTITION BY car ORDER BY seq) AS trip
    FROM track_rows
), visits AS (
    SELECT t::DATE AS flow_date, monitor_id AS a,
           lead(monitor_id) OVER along AS b, lead(monitor_id, 2) OVER along AS c
    FROM in_trips
    WHERE gap IS NULL OR gap > 1800 OR monitor_id <> station_before
    WINDOW along AS (PARTITION BY car, trip ORDER BY seq)
), drives AS (
    SELECT flow_date, a, b, c FROM visits WHERE a <> c
    UNION ALL
    SELECT flow_date, a, NULL, b FROM visits WHERE a <> b
), lies_between AS (
    SELECT a, b, c FROM drives GROUP BY a, b, c
    QUALIFY b IS NOT NULL AND count(*) >= 5 AND 2 * count(*) > sum(count(*)) OVER (PARTITION BY a, c)
)
SELECT l.b AS monitor_id, flow_date, count(d.b) AS read_count, count(*) - count(d.b) AS miss_count,
       (count(*) - count(d.b)) / count(*) AS miss_rate
FROM drives d JOIN lies_between l ON d.a = l.a AND d.c = l.c AND coalesce(d.b, l.b) = l.b
GROUP BY l.b, flow_date
