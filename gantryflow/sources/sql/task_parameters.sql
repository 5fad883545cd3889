-- Every request with its parameters as columns.
SELECT task_id, task_type, task_status,
       given ->> '$.startDate[0]' AS start_date,
       given ->> '$.endDate[0]' AS end_date,
       CASE WHEN regexp_full_match(given ->> '$.topNum[0]', '[0-9]{1,9}')
            THEN CAST(given ->> '$.topNum[0]' AS BIGINT) END AS top_num,
       CASE WHEN regexp_full_match(given ->> '$.extractNum[0]', '[0-9]{1,9}')
            THEN CAST(given ->> '$.extractNum[0]' AS BIGINT) END AS extract_num,
       string_split(given ->> '$.roadFlow[0]', ',') AS route,
       string_split(given ->> '$.cars[0]', ',') AS wanted_cars,
       string_split(given ->> '$.monitorIds[0]', ',') AS wanted_stations,
       given ->> '$.areaName[0]' AS wanted_area,
       given
FROM (SELECT *, CASE WHEN json_valid(task_param) THEN task_param END AS given FROM job_tasks)
