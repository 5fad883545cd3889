SELECT message_id, received_at, payload FROM passage_feed WHERE payload IS NOT NULL
QUALIFY coalesce(
    received_at > lag(received_at) OVER (PARTITION BY payload ORDER BY received_at, message_id)
                  + INTERVAL 600 SECOND,
    true
)
