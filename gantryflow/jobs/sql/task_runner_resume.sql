SELECT *, CASE WHEN outcome = 'done' THEN (
    SELECT count(*) FROM passages WHERE action_date BETWEEN start_date AND end_date
) END AS input_rows
FROM (
    SELECT task_id, task_type, start_date, end_date,
           CASE WHEN task_status = 'done' THEN 'skipped'
                WHEN coalesce(task_type, '') NOT IN (
                    'station_flow', 'car_sampling', 'car_tracking', 'area_top_roads',
                    'route_conversion'
                ) THEN 'unsupported'
                WHEN start_date IS NULL OR end_date IS NULL
                     OR (task_type = 'route_conversion' AND route IS NULL)
                     OR (task_type = 'station_flow' AND top_num IS NULL)
                     OR (task_type = 'car_sampling' AND extract_num IS NULL) THEN 'rejected'
                ELSE 'done' END AS outcome
    FROM task_parameters
)
