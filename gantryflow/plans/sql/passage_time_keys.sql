SELECT action_date, action_time, t AS event_time,
       strftime(t, '%Y-%m-%d_%H') AS date_hour, strftime(t, '%Y%m%d') AS date_key,
       strftime(t, '%Y%m%d%H%M') AS minute_key,
       strftime(slot, '%Y-%m-%d %H:%M~') || strftime(slot + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M')
           AS range_time,
       CASE WHEN t::DATE = DATE '2024-03-03' THEN 'today'
            WHEN t::DATE = DATE '2024-03-02' THEN 'yesterday'
            WHEN t IS NOT NULL THEN 'other' END AS day_label,
       CASE WHEN action_date LIKE '0000%' THEN NULL
            WHEN regexp_full_match(action_date, '\d{4}-\d\d-\d\d') THEN TRY_CAST(action_date AS DATE)
            WHEN regexp_full_match(action_date, '\d{8}') THEN try_strptime(action_date, '%Y%m%d')::DATE
       END AS filed_date
FROM (SELECT *, time_bucket(INTERVAL 5 MINUTE, t) AS slot FROM typed_passages)
