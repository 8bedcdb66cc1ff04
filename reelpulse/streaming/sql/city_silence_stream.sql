SELECT city, msg_ts AS silent_since, lead(msg_ts) OVER (PARTITION BY city ORDER BY msg_ts) AS resumed_at
FROM count_updates
WHERE origin = 'topic' AND city <> 'Unknown'
GROUP BY city, msg_ts
QUALIFY coalesce(resumed_at, (SELECT max(msg_ts) FROM count_messages WHERE origin = 'topic'))
        > silent_since + INTERVAL 60 MINUTE
