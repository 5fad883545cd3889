WITH compared AS (
    SELECT *, list_zip(
        [given ->> '$.plateColor[0]', given ->> '$.vehicleType[0]', given ->> '$.bodyColor[0]',
         given ->> '$.brand[0]', given ->> '$.modelName[0]', given ->> '$.modelYear[0]'],
        [plate_color, vehicle_type, body_color, brand, model_name, model_year::VARCHAR]
    ) AS demands
    FROM task_passages JOIN vehicles USING (car)
    WHERE task_type = 'vehicle_search'
      AND (wanted_stations IS NULL OR list_contains(wanted_stations, nullif(monitor_id, '')))
)
SELECT task_id, car, brand, model_name, count(*) AS passage_count,
       count(DISTINCT nullif(monitor_id, '')) AS station_count, max(action_date) AS last_date
FROM compared
WHERE len([d FOR d IN demands IF d[1] IS NOT NULL
           AND lower(trim(d[1], ' ')) IS DISTINCT FROM lower(trim(d[2], ' '))]) = 0
GROUP BY ALL
