SELECT msg_partition, msg_offset, msg_ts, window_start, window_end, city, ratings_per_minute
FROM count_messages
WHERE origin = 'topic'
