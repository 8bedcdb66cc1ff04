-- The number of raw records per city and minute.
SELECT city, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS ratings_per_minute
FROM raw_messages
WHERE msg_ts IS NOT NULL
GROUP BY city, window_start
