SELECT city, max(minute) AS window_start, arg_max(n, minute) AS ratings_per_minute,
       sum(n)::BIGINT AS total_ratings, count(*) FILTER (n > 20 AND city <> 'Unknown') AS alerts
FROM (
    SELECT coalesce(first_city, 'Unknown') AS city, date_trunc('minute', polled_at) AS minute,
           count(*) AS n
    FROM feed_ratings
    LEFT JOIN point_cities USING (longitude, latitude)
    GROUP BY ALL
)
GROUP BY city
