SELECT msg_ts::DATE AS msg_date, msg_partition, count(*) AS records,
       count(*) FILTER (wait_ms > 30 * 60 * 1000) AS overdue,
       avg(wait_ms) AS mean_wait_ms, max(wait_ms) AS max_wait_ms
FROM (
    SELECT *, floor((epoch_us(synced_at) - epoch_us(msg_ts)) / 1000)::BIGINT AS wait_ms
    FROM count_messages
    WHERE origin = 'warehouse'
)
GROUP BY ALL
