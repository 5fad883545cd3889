SELECT DISTINCT message_id, received_at, saved_at, car, monitor_id, action_time, payload
FROM (
    SELECT *, (SELECT max(saved_at) FROM watchlist WHERE saved_at <= received_at) AS edition
    FROM feed_fields WHERE car <> ''
)
JOIN watchlist ON plate = car AND saved_at = edition
