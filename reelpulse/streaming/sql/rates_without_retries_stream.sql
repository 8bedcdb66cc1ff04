SELECT city, window_start, count(DISTINCT (msg_ts, msg_value)) AS ratings_per_minute,
       count(*) - ratings_per_minute AS retries,
       ratings_per_minute <= 20 AND count(*) > 20 AS inflated
FROM raw_messages
WHERE msg_ts IS NOT NULL
GROUP BY city, window_start
