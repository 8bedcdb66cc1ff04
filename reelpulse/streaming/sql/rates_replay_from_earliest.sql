SELECT city, window_start, count(*) AS ratings_per_minute,
       CASE count(*) FILTER (appended_at < TIMESTAMP '2025-04-12 19:32:30')
            WHEN 0 THEN 'new' WHEN count(*) THEN 'same' ELSE 'changed' END AS outcome
FROM raw_messages
WHERE msg_ts IS NOT NULL
GROUP BY city, window_start
