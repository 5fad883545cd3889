-- The well-formed station=time entries of every archived track that has a car.
SELECT *, CASE WHEN regexp_full_match(written, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d')
                    AND written NOT LIKE '0000%'
               THEN TRY_CAST(written[1:10] AS DATE) + TRY_CAST(written[12:] AS INTERVAL) END AS t
FROM (
    SELECT *, split_part(piece, '=', 1) AS monitor_id, split_part(piece, '=', 2) AS written
    FROM (
        SELECT row_no, task_id, car, unnest(pieces) AS piece,
               generate_subscripts(pieces, 1) AS entry_no
        FROM (
            SELECT *, row_number() OVER () AS row_no, string_split(track, '|') AS pieces
            FROM track_archive WHERE car <> ''
        )
    )
    WHERE regexp_full_match(piece, '[^=]+=[^=]+')
)
