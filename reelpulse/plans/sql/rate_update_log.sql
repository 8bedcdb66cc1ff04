WITH batched AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, appended_at) + INTERVAL 10 SECOND AS batch_end,
           max(msg_ts) OVER (ORDER BY epoch_us(batch_end)
                             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM raw_messages
    WHERE msg_ts IS NOT NULL
)
SELECT batch_end, city, window_start, count(*) AS added,
       (sum(count(*)) OVER (PARTITION BY city, window_start ORDER BY batch_end))::BIGINT
           AS ratings_per_minute
FROM batched
WHERE high_mark IS NULL OR window_start + INTERVAL 1 MINUTE > high_mark - INTERVAL 10 MINUTE
GROUP BY batch_end, city, window_start
