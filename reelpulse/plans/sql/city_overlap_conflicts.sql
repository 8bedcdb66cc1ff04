SELECT first_city AS winner, label AS loser, count(*) AS ratings
FROM archived_ratings
JOIN point_cities USING (longitude, latitude)
JOIN covered_points USING (longitude, latitude)
WHERE kind = 'city' AND rank > first_rank
GROUP BY ALL
