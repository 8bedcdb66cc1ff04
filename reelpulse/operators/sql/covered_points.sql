-- Each archived, polled or sent point with each shape that covers it, by testing all its edges.
WITH points AS (
    SELECT longitude, latitude FROM archived_ratings
    UNION
    SELECT longitude, latitude FROM feed_ratings
    UNION
    SELECT longitude, latitude FROM raw_decode
    UNION
    SELECT latitude, longitude FROM raw_decode
), sides AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS turn
    FROM points
    JOIN shape_boxes ON longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat
    JOIN shape_edges USING (kind, rank)
), rings AS (
    SELECT kind, rank, label, longitude, latitude, polygon_no, ring_no,
           bool_or(turn = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                            AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_ring,
           count_if((y1 > latitude) <> (y2 > latitude) AND (turn > 0) = (y2 > y1)) % 2 = 1 AS inside
    FROM sides
    GROUP BY ALL
)
SELECT DISTINCT kind, rank, label, longitude, latitude
FROM rings
GROUP BY kind, rank, label, longitude, latitude, polygon_no
HAVING bool_or(on_ring) OR (bool_or(inside AND ring_no = 0) AND NOT bool_or(inside AND ring_no > 0))
