SELECT city, window_start,
       (row_number() OVER (
           same_minute ORDER BY movie_id IS NULL, count(*) DESC, movie_id
       ))::INT AS place,
       movie_id, count(*) AS movie_ratings,
       (sum(count(*)) OVER same_minute)::BIGINT AS ratings_per_minute
FROM raw_messages
WHERE msg_ts IS NOT NULL AND city_name <> 'Unknown'
GROUP BY city, window_start, movie_id
WINDOW same_minute AS (PARTITION BY city, window_start)
QUALIFY ratings_per_minute > 20 AND place <= 3 AND movie_id IS NOT NULL
