SELECT city, threshold, count(*) FILTER (ratings_per_minute > threshold) AS alerts,
       count(DISTINCT window_start::DATE) FILTER (ratings_per_minute > threshold) AS alert_days,
       alerts / count(*) AS alert_share
FROM (SELECT *, unnest([5, 10, 20, 50, 100, 500]) AS threshold FROM city_minutes)
GROUP BY city, threshold
