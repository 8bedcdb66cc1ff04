-- The usable shapes of both kinds, as lists of polygons, rings and positions.
SELECT *
FROM (
    SELECT kind, rank, label,
           CASE doc ->> '$.type'
               WHEN 'Polygon' THEN [TRY_CAST(doc -> '$.coordinates' AS DOUBLE[][][])]
               WHEN 'MultiPolygon' THEN TRY_CAST(doc -> '$.coordinates' AS DOUBLE[][][][])
           END AS polygons
    FROM (
        SELECT 'city' AS kind, city_rank AS rank, city AS label, TRY_CAST(geojson AS JSON) AS doc
        FROM city_shapes
        UNION ALL
        SELECT 'zone', zone_id, zone_name, TRY_CAST(geojson AS JSON) FROM zone_shapes
    )
)
WHERE list_bool_and([len(rings) > 0 FOR rings IN polygons])
  AND list_bool_and([len(ring) >= 4 AND ring[1] = ring[-1] FOR ring IN flatten(polygons)])
  AND list_bool_and([list_count(point) >= 2 FOR point IN flatten(flatten(polygons))])
