WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([car_a, car_b]) AS car, unnest([car_b, car_a]) AS other
    FROM following_suspects WHERE shared_stations >= 5
), reach AS (
    SELECT car, car AS origin FROM linked GROUP BY car HAVING car < min(other)
    UNION
    SELECT other, origin FROM reach JOIN linked USING (car)
)
SELECT car, group_id, count(*) OVER (PARTITION BY group_id) AS group_size, links
FROM (SELECT car, min(origin) AS group_id FROM reach GROUP BY car)
JOIN (SELECT car, count(*) AS links FROM linked GROUP BY car) USING (car)
