WITH counts AS (
    SELECT car, monitor_id, count(*) AS n, unnest(['|', ';']) AS delimiter
    FROM passages
    WHERE car <> '' AND regexp_full_match(monitor_id, '[0-9]+')
    GROUP BY car, monitor_id
)
SELECT car, delimiter,
       replace(string_agg(monitor_id || '=' || n, '|' ORDER BY monitor_id), '|', delimiter) AS record,
       max(n::VARCHAR) FILTER (monitor_id = '0000') AS field_value,
       string_agg(monitor_id || '=' || if(monitor_id = '0000', 0, n), '|' ORDER BY monitor_id) AS edited,
       count(*) AS field_count, sum(n)::BIGINT AS value_sum
FROM counts
GROUP BY car, delimiter
