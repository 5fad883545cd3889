WITH ahead AS (
    SELECT list(monitor_id) OVER (
        PARTITION BY car ORDER BY t, monitor_id ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    ) AS stations
    FROM punctual_records WHERE car <> '' AND monitor_id <> ''
), counted AS (
    SELECT step, array_to_string(wanted, ',') AS prefix,
           (SELECT count(*) FROM ahead WHERE stations[1:step] = wanted) AS matches
    FROM (
        SELECT step, ['0000', '0001', '0002', '0003'][1:step] AS wanted
        FROM (VALUES (1), (2), (3), (4)) steps (step)
    )
)
SELECT step, prefix, matches, ((200 * matches + earlier) // nullif(2 * earlier, 0)) / 100 AS rate
FROM (SELECT *, lag(matches) OVER (ORDER BY step) AS earlier FROM counted)
