SELECT listed_car,
       row_number() OVER (
           PARTITION BY listed_car ORDER BY followed_sightings DESC, stations DESC, follower
       )::INTEGER AS place,
       follower, followed_sightings, stations
FROM (
    SELECT car AS listed_car, other AS follower,
           count(DISTINCT (monitor_id, t)) AS followed_sightings,
           count(DISTINCT monitor_id) AS stations
    FROM near_sightings JOIN current_watchlist ON car = plate
    WHERE later_by > 0 GROUP BY car, other HAVING stations >= 3
)
QUALIFY place <= 10
