WITH counted AS (SELECT car, count(*) AS n FROM passages WHERE car <> '' GROUP BY car),
     known AS (SELECT car, coalesce(n, 0) AS n FROM vehicles LEFT JOIN counted USING (car))
SELECT u.car, u.n AS readings, count(k.car) AS candidate_count,
       first(k.car ORDER BY k.n DESC, k.car) AS best_match, max(k.n) AS best_readings
FROM (SELECT * FROM counted ANTI JOIN vehicles USING (car)) u
LEFT JOIN known k ON CASE WHEN length(u.car) = length(k.car) THEN
    len([i FOR i IN range(1, length(k.car) + 1) IF u.car[i] <> k.car[i]]) = 1 END
GROUP BY u.car, u.n
