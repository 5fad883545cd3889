-- Every ordered pair of distinct sightings of different cars at one station within five minutes.
WITH seen AS MATERIALIZED (
    SELECT DISTINCT monitor_id, t, car, epoch(time_bucket(INTERVAL 5 MINUTE, t))::BIGINT AS slot
    FROM sightings
)
SELECT monitor_id, a.t, a.car, b.car AS other, date_diff('second', a.t, b.t) AS later_by
FROM seen a
JOIN (SELECT monitor_id, t, car, slot + unnest([-300, 0, 300]) AS slot FROM seen) b
    USING (monitor_id, slot)
WHERE a.car <> b.car AND abs(later_by) <= 300
