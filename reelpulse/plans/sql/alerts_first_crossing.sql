SELECT city, date_trunc('minute', ingest_ts) AS window_start, rating_id, ingest_ts AS crossed_at,
       count(*) OVER (PARTITION BY city, window_start) AS final_count
FROM archived_ratings
WHERE ingest_ts IS NOT NULL AND city <> 'Unknown'
QUALIFY row_number() OVER (PARTITION BY city, window_start ORDER BY ingest_ts, rating_id) = 21
