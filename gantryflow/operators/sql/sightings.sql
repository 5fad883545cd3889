SELECT * FROM typed_passages WHERE t IS NOT NULL AND car <> '' AND monitor_id <> ''
