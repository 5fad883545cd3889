SELECT task_id, p.*
FROM (
    SELECT DISTINCT task_id, start_date, end_date, unnest(wanted_cars) AS plate
    FROM task_parameters WHERE task_type = 'car_search'
)
JOIN passages p ON car = plate AND plate <> '' AND action_date BETWEEN start_date AND end_date
