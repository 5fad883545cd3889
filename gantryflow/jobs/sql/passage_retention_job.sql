WITH judged AS (
    SELECT *, coalesce(t < '2024-02-26', false) AS expired,
           coalesce(car IN (SELECT plate FROM current_watchlist), false) AS listed
    FROM typed_passages
)
SELECT monitor_id, t::DATE AS flow_date, count(*) FILTER (NOT expired) AS current_rows,
       count(*) FILTER (expired AND listed) AS held_rows,
       count(*) FILTER (expired AND NOT listed) AS deleted_rows,
       count(DISTINCT nullif(car, '')) FILTER (expired AND NOT listed) AS deleted_cars
FROM judged
GROUP BY ALL
