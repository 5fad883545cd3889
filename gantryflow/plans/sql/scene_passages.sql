WITH scenes AS (
    SELECT DISTINCT task_id, unnest(wanted_stations) AS station,
           TRY_CAST(start_date[1:10] AS DATE) + TRY_CAST(start_date[12:] AS INTERVAL) AS opens,
           TRY_CAST(end_date[1:10] AS DATE) + TRY_CAST(end_date[12:] AS INTERVAL) AS closes
    FROM task_parameters
    WHERE task_type = 'station_search'
      AND regexp_full_match(start_date, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
      AND regexp_full_match(end_date, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
)
SELECT task_id, p.*
FROM scenes JOIN typed_passages p ON monitor_id = station AND t > opens AND t < closes
WHERE station <> ''
