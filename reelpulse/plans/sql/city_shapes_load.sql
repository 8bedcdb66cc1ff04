SELECT city_rank, city, shape.rank IS NOT NULL AS usable,
       len(shape.polygons)::INT AS polygons,
       list_sum([len(rings) - 1 FOR rings IN shape.polygons])::INT AS holes,
       list_sum([len(ring) - 1 FOR ring IN flatten(shape.polygons)])::INT AS edges,
       min_lon, min_lat, max_lon, max_lat
FROM city_shapes
LEFT JOIN well_formed_shapes AS shape ON shape.kind = 'city' AND shape.rank = city_rank
LEFT JOIN shape_boxes AS box ON box.kind = 'city' AND box.rank = city_rank
