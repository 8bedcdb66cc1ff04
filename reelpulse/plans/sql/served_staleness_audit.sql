SELECT city, msg_ts AS stale_from, lead(msg_ts) OVER in_order AS stale_until,
       max(window_start) AS served_window,
       max(max(window_start)) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_window
FROM count_updates
WHERE origin = 'warehouse'
GROUP BY city, msg_ts
WINDOW in_order AS (PARTITION BY city ORDER BY msg_ts)
QUALIFY served_window < newest_window
