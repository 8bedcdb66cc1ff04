-- Every edge of every usable shape. Ring 0 of a polygon is its outline.
SELECT kind, rank, label, polygon_no, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
FROM (
    SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
    FROM (
        SELECT * EXCLUDE (rings), unnest(range(len(rings))) AS ring_no, unnest(rings) AS ring
        FROM (
            SELECT kind, rank, label,
                   unnest(range(len(polygons))) AS polygon_no, unnest(polygons) AS rings
            FROM well_formed_shapes
        )
    )
)
