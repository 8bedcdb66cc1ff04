SELECT city, date_trunc('minute', ingest_ts) AS window_start,
       window_start + INTERVAL 1 MINUTE AS window_end, window_start::DATE AS window_date,
       count(*) AS ratings_per_minute,
       coalesce(count(*) > 20 AND city <> 'Unknown', false) AS is_alert
FROM archived_ratings
WHERE ingest_ts IS NOT NULL
GROUP BY city, window_start
