SELECT monitor_id,
       row_number() OVER (PARTITION BY monitor_id ORDER BY count(*) DESC, car)::INTEGER AS place,
       sum(count(*)) OVER (PARTITION BY monitor_id)::BIGINT AS station_rows,
       car, count(*) AS approx_count
FROM passages WHERE car <> '' AND monitor_id <> '' GROUP BY monitor_id, car
QUALIFY place <= 5 AND count(*) OVER (PARTITION BY monitor_id) >= 5
