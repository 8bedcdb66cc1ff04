SELECT cells_per_degree,
       floor(longitude * cells_per_degree)::INT AS cell_x,
       floor(latitude * cells_per_degree)::INT AS cell_y,
       count(*) AS ratings, count(*) FILTER (city = 'Unknown') AS unknown_ratings,
       avg(score) AS mean_rating
FROM (SELECT *, unnest([1, 8, 64]) AS cells_per_degree FROM archived_ratings)
WHERE abs(longitude) <= 180 AND abs(latitude) <= 90
GROUP BY ALL
