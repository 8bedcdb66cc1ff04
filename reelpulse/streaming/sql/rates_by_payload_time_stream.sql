SELECT city, date_trunc('minute', coalesce(given_at, msg_ts)) AS window_start,
       count(*) AS ratings_per_minute, count(*) - count(given_at) AS fallbacks
FROM raw_messages
WHERE coalesce(given_at, msg_ts) IS NOT NULL
GROUP BY ALL
