WITH stepped AS (
    SELECT city, msg_ts,
           msg_ts > lag(msg_ts) OVER (PARTITION BY city ORDER BY msg_ts) + INTERVAL 5 MINUTE AS opens
    FROM raw_messages
    WHERE msg_ts IS NOT NULL AND city_name <> 'Unknown'
)
SELECT city, min(msg_ts) AS first_ts, max(msg_ts) AS last_ts, count(*) AS ratings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY msg_ts) AS run FROM stepped)
GROUP BY city, run
