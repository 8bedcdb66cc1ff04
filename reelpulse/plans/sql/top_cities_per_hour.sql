WITH ranked AS (
    SELECT date_trunc('hour', window_start) AS hour_start, city,
           sum(ratings_per_minute)::BIGINT AS ratings,
           (row_number() OVER (PARTITION BY hour_start ORDER BY ratings DESC, city))::INT AS place,
           ratings / sum(ratings) OVER (PARTITION BY hour_start) AS share
    FROM city_minutes
    GROUP BY hour_start, city
)
SELECT this.hour_start, this.place, this.city, this.ratings, this.share, earlier.place AS previous_place
FROM ranked AS this
LEFT JOIN ranked AS earlier
       ON earlier.city = this.city AND earlier.hour_start = this.hour_start - INTERVAL 1 HOUR
WHERE this.place <= 5
