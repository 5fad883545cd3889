-- Every message with its fields as given, its time as t and its speed as kmh.
SELECT message_id, received_at, payload, coalesce(len(f) = 8, false) AS is_record,
       f[1] AS action_date, f[2] AS monitor_id, f[3] AS camera_id, f[4] AS car,
       f[5] AS action_time, f[6] AS speed, f[7] AS road_id, f[8] AS area_id,
       CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
                 AND f[5] NOT LIKE '0000%'
            THEN TRY_CAST(f[5][1:10] AS DATE) + TRY_CAST(f[5][12:] AS INTERVAL)
       END AS t,
       CASE WHEN regexp_full_match(f[6], '[+-]?\d+') THEN TRY_CAST(f[6] AS INTEGER) END AS kmh
FROM (SELECT *, string_split(payload, chr(9)) AS f FROM passage_feed)
