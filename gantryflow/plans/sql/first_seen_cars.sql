SELECT t::DATE AS first_date, monitor_id, count(*) AS new_cars,
       count(*) FILTER (car NOT IN (SELECT car FROM vehicles)) AS unregistered_cars
FROM track_rows WHERE seq = 1 GROUP BY first_date, monitor_id
