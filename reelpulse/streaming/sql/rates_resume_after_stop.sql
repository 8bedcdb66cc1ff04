WITH marked AS (
    SELECT *, appended_at < TIMESTAMP '2025-04-12 19:32:30' AS before_stop,
           max(msg_ts) FILTER (before_stop) OVER () - INTERVAL 10 MINUTE AS closed_until
    FROM raw_messages
    WHERE msg_ts IS NOT NULL
)
SELECT city, window_start, count(*) FILTER (before_stop) AS count_at_stop, count(*) AS ratings_per_minute
FROM marked
WHERE before_stop OR (window_start + INTERVAL 1 MINUTE <= closed_until) IS NOT TRUE
GROUP BY ALL
