SELECT city, count_if(job = 'feed')::BIGINT AS feed_ratings,
       count_if(job = 'archive')::BIGINT AS archive_ratings
FROM (
    SELECT label AS city, '' AS job FROM well_formed_shapes WHERE kind = 'city'
    UNION ALL
    SELECT 'Unknown', ''
    UNION ALL
    SELECT city, 'feed' FROM tagged_ratings
    UNION ALL
    SELECT coalesce(first_city, 'Unknown'), 'archive'
    FROM archived_ratings
    LEFT JOIN point_cities USING (longitude, latitude)
)
GROUP BY city
