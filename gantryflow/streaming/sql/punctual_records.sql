SELECT * FROM feed_fields
WHERE is_record AND t BETWEEN received_at - INTERVAL 600 SECOND AND received_at + INTERVAL 60 SECOND
