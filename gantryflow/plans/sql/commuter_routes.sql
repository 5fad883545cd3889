WITH in_peak AS (
    SELECT car, route, start_time::DATE AS day,
           CASE WHEN hour(start_time) BETWEEN 6 AND 9 THEN 'morning'
                WHEN hour(start_time) BETWEEN 16 AND 19 THEN 'evening' END AS peak
    FROM car_trips WHERE route <> origin AND peak IS NOT NULL
), usual AS (
    SELECT car, peak, route, count(DISTINCT day) AS route_days FROM in_peak
    GROUP BY car, peak, route
    QUALIFY row_number() OVER (PARTITION BY car, peak ORDER BY route_days DESC, route) = 1
)
SELECT *, route_days / peak_days AS regularity
FROM usual
JOIN (SELECT car, peak, count(DISTINCT day) AS peak_days FROM in_peak GROUP BY ALL) USING (car, peak)
WHERE route_days >= 3
