WITH hours AS (
    SELECT strftime(t, '%Y-%m-%d_%H') AS date_hour, t::DATE AS sample_date,
           count(DISTINCT car) AS hour_cars
    FROM typed_passages WHERE t IS NOT NULL AND car <> '' GROUP BY ALL
)
SELECT *, least(floor(hour_cars / day_cars * per_day)::BIGINT, hour_cars) AS quota
FROM (
    SELECT *, sum(hour_cars) OVER (PARTITION BY sample_date)::BIGINT AS day_cars,
           1400 // count(DISTINCT sample_date) OVER () AS per_day
    FROM hours
)
