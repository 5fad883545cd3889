WITH kept AS MATERIALIZED (SELECT * FROM punctual_records WHERE car <> '' AND monitor_id <> '')
SELECT a.message_id AS lead_message_id,
       row_number() OVER (PARTITION BY a.message_id ORDER BY b.t, b.message_id)::INTEGER AS place,
       monitor_id, a.car AS listed_car, b.message_id AS follower_message_id, b.car AS follower,
       date_diff('second', a.t, b.t) AS seconds_behind
FROM (SELECT * FROM kept WHERE car IN (SELECT plate FROM watchlist)) a JOIN kept b USING (monitor_id)
WHERE a.car <> b.car AND seconds_behind BETWEEN 1 AND 300
QUALIFY place <= 3
