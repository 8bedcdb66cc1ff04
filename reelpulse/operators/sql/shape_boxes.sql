-- The bounding box of every usable shape.
SELECT kind, rank, min(x1) AS min_lon, min(y1) AS min_lat, max(x1) AS max_lon, max(y1) AS max_lat
FROM shape_edges
GROUP BY ALL
