WITH listed AS (
    SELECT *, regexp_matches(track, '[=|]') AS timed,
           [x FOR x IN string_split(track, CASE WHEN timed THEN '|' ELSE ',' END) IF x <> ''] AS xs
    FROM track_archive
), pieces AS (
    SELECT task_id, track_date, car, timed, unnest(xs) AS piece,
           generate_subscripts(xs, 1)::INTEGER AS entry_no
    FROM listed
), typed AS (
    SELECT *, CASE WHEN NOT timed OR regexp_full_match(piece, '[^=]+=[^=]+')
                   THEN split_part(piece, '=', 1) END AS monitor_id,
           CASE WHEN regexp_full_match(piece, '[^=]+=\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
                     AND piece NOT LIKE '%=0000%'
                THEN TRY_CAST(piece[-19:-10] AS DATE) + TRY_CAST(piece[-8:] AS INTERVAL)
           END AS visit_time
    FROM pieces
)
SELECT task_id, track_date, car, entry_no,
       CASE WHEN NOT timed THEN 'untimed' WHEN monitor_id IS NULL THEN 'malformed'
            WHEN visit_time IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
       monitor_id, visit_time
FROM typed
