SELECT city, window_start, ratings_per_minute, msg_ts
FROM served_rows
WHERE city = 'Velomund'
ORDER BY recency
LIMIT 1
