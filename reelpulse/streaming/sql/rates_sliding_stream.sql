SELECT city, start AS window_start, start + INTERVAL 5 MINUTE AS window_end,
       sum(ratings_per_minute)::BIGINT AS ratings, ratings / 5 AS mean_per_minute
FROM (SELECT *, window_start - to_minutes(unnest(range(5))) AS start FROM raw_minutes)
GROUP BY city, start
