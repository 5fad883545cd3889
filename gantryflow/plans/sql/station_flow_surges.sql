WITH hours AS (
    SELECT monitor_id, date_trunc('hour', t) AS hour_start, count(*) AS car_count
    FROM typed_passages WHERE t IS NOT NULL AND monitor_id <> '' GROUP BY ALL
), compared AS (
    SELECT *, (SELECT count(DISTINCT hour_start::DATE) - 1 FROM hours) AS other_days,
           sum(car_count) OVER (PARTITION BY monitor_id, hour(hour_start)) - car_count AS elsewhen
    FROM hours
)
SELECT monitor_id, hour_start, car_count, elsewhen / other_days AS usual_count,
       car_count / nullif(usual_count, 0) AS surge_factor
FROM compared
WHERE other_days > 0 AND car_count >= 10 AND car_count * other_days >= 4 * elsewhen
