WITH checked AS (
    SELECT unnest([
        {name: 'action_date', text: action_date,
         ok: regexp_full_match(action_date, '\d{4}-\d\d-\d\d') AND action_date NOT LIKE '0000%'
             AND TRY_CAST(action_date AS DATE) IS NOT NULL},
        {name: 'monitor_id', text: monitor_id, ok: regexp_full_match(monitor_id, '\d{4,}')},
        {name: 'camera_id', text: camera_id, ok: regexp_full_match(camera_id, '\d{5,}')},
        {name: 'car', text: car, ok: regexp_full_match(car, '[\x{4E00}-\x{9FFF}][A-Z]\d{5}')},
        {name: 'action_time', text: action_time, ok: t IS NOT NULL},
        {name: 'speed', text: speed, ok: kmh IS NOT NULL},
        {name: 'road_id', text: road_id, ok: regexp_full_match(road_id, '\d+')},
        {name: 'area_id', text: area_id, ok: regexp_full_match(area_id, '\d{2,}')}
    ], recursive := true)
    FROM typed_passages
)
SELECT column_name, count(name) - count(text) AS null_count,
       count(*) FILTER (text = '') AS empty_count, count(*) FILTER (ok) AS valid_count,
       count(*) FILTER (text <> '' AND NOT ok) AS malformed_count,
       count(DISTINCT text) AS distinct_count
FROM (
    SELECT unnest(['action_date', 'monitor_id', 'camera_id', 'car', 'action_time', 'speed',
                   'road_id', 'area_id']) AS column_name
)
LEFT JOIN checked ON name = column_name
GROUP BY column_name
