SELECT city, window_start, count(*) AS updates,
       arg_max(ratings_per_minute, update_no) AS final_count, max(ratings_per_minute) AS max_count,
       count(*) FILTER (ratings_per_minute < previous) AS decreases,
       min(msg_ts) AS first_sent, max(msg_ts) AS last_sent,
       max(msg_ts) > window_start + INTERVAL 60 MINUTE AS replayed
FROM (
    SELECT *, lag(ratings_per_minute) OVER (PARTITION BY city, window_start ORDER BY update_no) AS previous
    FROM count_updates
    WHERE origin = 'warehouse'
)
GROUP BY city, window_start
