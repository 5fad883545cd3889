SELECT DISTINCT plate
FROM watchlist
WHERE plate <> '' AND saved_at = (SELECT max(saved_at) FROM watchlist)
