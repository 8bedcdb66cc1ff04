WITH untagged AS (
    SELECT rating_id, longitude, latitude FROM archived_ratings WHERE city = 'Unknown'
), feet AS (
    SELECT *,
           ((longitude - x1) * (x2 - x1) + (latitude - y1) * (y2 - y1))
               / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0) AS along,
           CASE WHEN along >= 1 THEN x2 WHEN along > 0 THEN x1 + along * (x2 - x1) ELSE x1 END AS x,
           CASE WHEN along >= 1 THEN y2 WHEN along > 0 THEN y1 + along * (y2 - y1) ELSE y1 END AS y
    FROM untagged
    JOIN shape_boxes ON longitude BETWEEN min_lon - 0.11 AND max_lon + 0.11
                    AND latitude BETWEEN min_lat - 0.11 AND max_lat + 0.11
    JOIN shape_edges USING (kind, rank)
), distances AS (
    SELECT rating_id, kind, rank, label, sqrt((longitude - x) ^ 2 + (latitude - y) ^ 2) AS distance
    FROM feet
    UNION ALL
    SELECT rating_id, kind, rank, label, 0
    FROM untagged
    JOIN covered_points USING (longitude, latitude)
)
SELECT rating_id, label AS nearest_city, distance AS distance_deg
FROM untagged
LEFT JOIN (SELECT * FROM distances WHERE kind = 'city' AND distance <= 0.1) USING (rating_id)
QUALIFY row_number() OVER (PARTITION BY rating_id ORDER BY distance, rank) = 1
