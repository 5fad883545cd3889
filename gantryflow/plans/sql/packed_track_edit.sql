SELECT task_id, track_date, car,
       nullif(regexp_extract(track, '(^|\|)0000=([^=|]+)(\||$)', 2), '') AS old_value,
       regexp_replace(track, '(^|\|)0000(=[^|]*)?(\||$)', '\10000=withheld\3') AS new_track,
       new_track IS DISTINCT FROM track AS changed
FROM track_archive
