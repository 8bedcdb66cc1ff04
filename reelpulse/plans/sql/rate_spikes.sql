WITH summed AS (
    SELECT *, coalesce(sum(ratings_per_minute) OVER baseline, 0) AS total,
           coalesce(sum(ratings_per_minute * ratings_per_minute) OVER baseline, 0) AS squares
    FROM city_minutes
    WINDOW baseline AS (PARTITION BY city ORDER BY window_start
                        RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
)
SELECT city, window_start, ratings_per_minute, total / 60 AS baseline_mean,
       sqrt(60 * squares - total * total) / 60 AS baseline_sd
FROM summed
WHERE ratings_per_minute >= 5
  AND (60 * ratings_per_minute - total) * abs(60 * ratings_per_minute - total)
      > 9 * (60 * squares - total * total)
