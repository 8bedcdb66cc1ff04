-- Each polled rating with the first city that covers it.
SELECT poll_id, element_no, movie_id, coalesce(first_city, 'Unknown') AS city, longitude, latitude
FROM feed_ratings
LEFT JOIN point_cities USING (longitude, latitude)
