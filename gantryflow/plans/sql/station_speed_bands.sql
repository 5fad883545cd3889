SELECT monitor_id,
       row_number() OVER (ORDER BY high_count DESC, medium_count DESC, normal_count DESC,
                                   low_count DESC, monitor_id)::INTEGER AS place,
       low_count, normal_count, medium_count, high_count, other_count
FROM (
    SELECT monitor_id,
           count(*) FILTER (kmh BETWEEN 0 AND 59) AS low_count,
           count(*) FILTER (kmh BETWEEN 60 AND 89) AS normal_count,
           count(*) FILTER (kmh BETWEEN 90 AND 119) AS medium_count,
           count(*) FILTER (kmh >= 120) AS high_count,
           count(*) FILTER (kmh IS NULL OR kmh < 0) AS other_count
    FROM typed_passages WHERE monitor_id <> '' GROUP BY monitor_id
)
