-- The raw passages with their time as t and their speed as kmh, each null if malformed.
SELECT *,
       CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
                 AND action_time NOT LIKE '0000%'
            THEN TRY_CAST(action_time[1:10] AS DATE) + TRY_CAST(action_time[12:] AS INTERVAL)
       END AS t,
       CASE WHEN regexp_full_match(speed, '[+-]?\d+') THEN TRY_CAST(speed AS INTEGER) END AS kmh
FROM passages
