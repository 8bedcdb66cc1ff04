-- The first city that covers each covered point.
SELECT longitude, latitude, min(rank) AS first_rank, arg_min(label, rank) AS first_city
FROM covered_points
WHERE kind = 'city'
GROUP BY ALL
