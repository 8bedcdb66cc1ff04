-- The windows in the warehouse with an update that qualifies for an alert.
SELECT city, window_start, max(ratings_per_minute) AS peak
FROM count_updates
WHERE origin = 'warehouse' AND qualifies
GROUP BY ALL
