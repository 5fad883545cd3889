WITH last_entries AS (
    SELECT * FROM archive_entries
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY row_no, monitor_id)
)
SELECT task_id, monitor_id,
       strftime(slot, '%Y-%m-%d %H:%M~') || strftime(slot + INTERVAL 5 MINUTE, '%Y-%m-%d %H:%M')
           AS range_time,
       string_agg(entry, '|' ORDER BY entry) AS cars, count(*) AS entry_count
FROM (
    SELECT DISTINCT task_id, monitor_id, time_bucket(INTERVAL 5 MINUTE, t) AS slot,
           car || '=' || written AS entry
    FROM last_entries WHERE t IS NOT NULL
)
GROUP BY task_id, monitor_id, slot
