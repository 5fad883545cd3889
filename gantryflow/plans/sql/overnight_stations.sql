SELECT car, station_before AS monitor_id, count(*) AS stays_there,
       sum(count(*)) OVER (PARTITION BY car)::BIGINT AS stays
FROM track_rows
WHERE gap > 6 * 3600 AND (t - INTERVAL 3 HOUR)::DATE > (t_before - INTERVAL 3 HOUR)::DATE
GROUP BY car, station_before
QUALIFY stays_there >= 2
    AND row_number() OVER (PARTITION BY car ORDER BY stays_there DESC, station_before) = 1
