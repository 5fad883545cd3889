SELECT monitor_id, t::DATE AS flow_date, count(*) AS car_count,
       count(DISTINCT nullif(car, '')) AS distinct_cars,
       count(DISTINCT action_date IS NOT DISTINCT FROM '2024-03-03') = 2 AS refreshed
FROM typed_passages WHERE t IS NOT NULL AND monitor_id <> '' GROUP BY ALL
