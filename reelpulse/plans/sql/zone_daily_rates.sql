SELECT zone_id, window_start::DATE AS rating_date, sum(n)::BIGINT AS ratings,
       max(n) AS peak_per_minute, first(window_start ORDER BY n DESC, window_start) AS peak_start
FROM (
    SELECT rank AS zone_id, date_trunc('minute', ingest_ts) AS window_start, count(*) AS n
    FROM archived_ratings
    JOIN covered_points USING (longitude, latitude)
    WHERE kind = 'zone' AND ingest_ts IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
