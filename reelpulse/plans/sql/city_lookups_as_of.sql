SELECT lookup_id, CASE WHEN recency IS NULL THEN 404 ELSE 200 END AS status,
       msg_ts, window_start, ratings_per_minute
FROM city_lookups AS asked
LEFT JOIN served_rows AS stored
       ON stored.city = asked.city AND epoch_us(synced_at) <= epoch_us(asked_at)
QUALIFY row_number() OVER (PARTITION BY lookup_id ORDER BY recency) = 1
