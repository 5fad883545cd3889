SELECT *, median_seconds / min(median_seconds) OVER (PARTITION BY from_station, to_station)
       AS delay_factor
FROM (
    SELECT from_station, to_station, hour(depart_time)::INTEGER AS start_hour, count(*) AS moves,
           list(duration ORDER BY duration)[(count(*) + 1) // 2] AS median_seconds,
           list(duration ORDER BY duration)[(9 * count(*) + 9) // 10] AS p90_seconds,
           avg(duration) AS avg_seconds
    FROM car_moves GROUP BY from_station, to_station, start_hour HAVING count(*) >= 5
)
