WITH usual AS (
    SELECT city, list_sort(list(ratings_per_minute))[(95 * count(*) + 99) // 100] AS high
    FROM count_updates
    WHERE origin = 'warehouse' AND is_last
    GROUP BY city
    HAVING count(*) >= 20
)
SELECT city, window_start, coalesce(high, 20) AS threshold, ratings_per_minute, msg_ts AS alerted_at
FROM count_updates
LEFT JOIN usual USING (city)
WHERE origin = 'topic' AND city <> 'Unknown' AND ratings_per_minute > threshold
QUALIFY update_no = min(update_no) OVER (PARTITION BY city, window_start)
