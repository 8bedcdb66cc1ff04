SELECT city, window_start, ratings_per_minute, msg_ts
FROM count_updates
WHERE origin = 'topic' AND is_last
QUALIFY window_start = max(window_start) OVER (PARTITION BY city)
