WITH readings AS (
    SELECT monitor_id, t, t::DATE AS flow_date,
           count(*) OVER (PARTITION BY monitor_id, t::DATE) AS day_count
    FROM typed_passages WHERE t IS NOT NULL AND monitor_id <> ''
), periods AS (
    SELECT monitor_id, flow_date, day_count,
           time_bucket(INTERVAL 5 MINUTE, t) - to_minutes(back) AS peak_start,
           count(*) AS peak_count
    FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM readings)
    GROUP BY ALL
)
SELECT *, peak_count / day_count AS peak_share
FROM periods WHERE peak_start BETWEEN flow_date AND flow_date + INTERVAL 23 HOUR
QUALIFY row_number() OVER (
    PARTITION BY monitor_id, flow_date ORDER BY peak_count DESC, peak_start
) = 1
