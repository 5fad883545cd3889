SELECT CASE grouping(area_id, road_id, monitor_id)
           WHEN 0 THEN 'station' WHEN 1 THEN 'road' WHEN 3 THEN 'area' ELSE 'city' END AS grain,
       area_id, road_id, monitor_id, count(*) AS car_count,
       count(DISTINCT nullif(car, '')) AS distinct_cars, avg(kmh) FILTER (kmh >= 0) AS avg_speed
FROM typed_passages GROUP BY ROLLUP (area_id, road_id, monitor_id)
