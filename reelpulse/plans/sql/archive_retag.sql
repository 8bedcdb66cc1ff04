SELECT rating_id, city AS old_city, coalesce(first_city, 'Unknown') AS new_city
FROM archived_ratings
LEFT JOIN point_cities USING (longitude, latitude)
WHERE old_city IS DISTINCT FROM new_city
