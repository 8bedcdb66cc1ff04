WITH calendar AS (
    SELECT isodow(day)::INT AS weekday, count(*) AS dates
    FROM (
        SELECT unnest(generate_series(min(window_start)::DATE, max(window_start)::DATE,
                                      INTERVAL 1 DAY)) AS day
        FROM city_minutes
    )
    GROUP BY ALL
), slots AS (
    SELECT city, (slot // 24 + 1)::INT AS weekday, (slot % 24)::INT AS hour_of_day
    FROM (SELECT city, unnest(range(168)) AS slot FROM city_minutes GROUP BY city)
)
SELECT slots.*, coalesce(sum(ratings_per_minute), 0)::BIGINT AS ratings,
       ratings / (60 * dates) AS mean_per_minute, coalesce(max(ratings_per_minute), 0) AS peak_per_minute
FROM slots
JOIN calendar USING (weekday)
LEFT JOIN city_minutes AS minutes
       ON minutes.city = slots.city AND isodow(window_start) = weekday AND hour(window_start) = hour_of_day
GROUP BY slots.city, weekday, hour_of_day, dates
