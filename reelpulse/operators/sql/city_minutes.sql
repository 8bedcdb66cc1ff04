-- The archived ratings per known city and minute.
SELECT city, date_trunc('minute', ingest_ts) AS window_start, count(*) AS ratings_per_minute
FROM archived_ratings
WHERE ingest_ts IS NOT NULL AND city <> 'Unknown'
GROUP BY ALL
