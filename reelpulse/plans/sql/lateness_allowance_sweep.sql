WITH marked AS (
    SELECT window_start,
           max(msg_ts) OVER (ORDER BY epoch_us(appended_at)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM raw_messages
    WHERE msg_ts IS NOT NULL
)
SELECT allowance_minutes, count(window_start) AS dropped,
       (SELECT count(*) FROM marked) - dropped AS kept, count(DISTINCT window_start) AS minutes_hit
FROM (SELECT unnest([0, 1, 2, 5, 10, 30, 60, 360]) AS allowance_minutes)
LEFT JOIN marked ON window_start + INTERVAL 1 MINUTE <= high_mark - to_minutes(allowance_minutes)
GROUP BY allowance_minutes
