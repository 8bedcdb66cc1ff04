SELECT *
FROM raw_minutes
WHERE window_end <= (SELECT max(msg_ts) FROM raw_messages) - INTERVAL 10 MINUTE
