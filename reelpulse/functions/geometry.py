"""Planar geometry on GeoJSON coordinates, in degrees. Arguments are column names or SQL strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    sqrt,
    try_divide,
    when,
)

from reelpulse.functions.columns import null_unless
from reelpulse.functions.strict_json import parse_json_strict


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in a numeric column with null."""
    return when(F.abs(col_name) < math.inf, col(col_name))


def parse_geojson_polygons(col_name: str) -> Column:
    """Parse a Polygon or MultiPolygon into MultiPolygon coordinates; return null otherwise."""

    def parse_coordinates(geometry_type: str, depth: int) -> Column:
        array_type = "array<" * depth + "double" + ">" * depth
        geometry = parse_json_strict(
            col(col_name), f"struct<type: string, coordinates: {array_type}>"
        )
        return null_unless(
            geometry, lambda parsed: parsed.type == geometry_type
        ).coordinates

    single_polygon = null_unless(
        array(parse_coordinates("Polygon", 3)), lambda polygons: isnotnull(polygons[0])
    )
    return coalesce(single_polygon, parse_coordinates("MultiPolygon", 4))


def is_well_formed(polygons: str) -> Column:
    """Check for one or more polygons, all with closed rings of at least four finite positions."""
    return expr(f"""
        size({polygons}) >= 1 AND forall({polygons}, rings ->
            size(rings) >= 1 AND forall(rings, ring ->
                size(ring) >= 4 AND get(ring, 0) = get(ring, size(ring) - 1) AND forall(ring, xy ->
                    size(xy) >= 2 AND forall(xy, number -> abs(number) < double('inf')))))
    """)


def bounds(positions: str) -> Column:
    """Return the bounding box ``(min_lon, min_lat, max_lon, max_lat)`` of an array of positions."""
    return expr(f"""struct(
        array_min(transform({positions}, xy -> xy[0])) AS min_lon,
        array_min(transform({positions}, xy -> xy[1])) AS min_lat,
        array_max(transform({positions}, xy -> xy[0])) AS max_lon,
        array_max(transform({positions}, xy -> xy[1])) AS max_lat
    )""")


def edges(path: str) -> Column:
    """Return edges ``(x1, y1, x2, y2)`` between consecutive positions of a full or partial ring.

    Each edge starts at its western endpoint, so adjacent polygons get identical values for a
    shared edge regardless of winding order.
    """
    return expr(f"""
        zip_with(slice({path}, 1, size({path}) - 1), slice({path}, 2, size({path}) - 1), (a, b) ->
            if(a <= b, named_struct('x1', a[0], 'y1', a[1], 'x2', b[0], 'y2', b[1]),
                       named_struct('x1', b[0], 'y1', b[1], 'x2', a[0], 'y2', a[1])))
    """)


def distance_to_edge(edge: str, lon: str, lat: str) -> Column:
    """Return the shortest distance from a point to an edge.

    Endpoints are used without interpolation, so shapes that share a vertex tie exactly.
    """
    x1, y1, x2, y2 = (col(f"{edge}.{field}") for field in ("x1", "y1", "x2", "y2"))
    x = col(lon)
    y = col(lat)
    dx = x2 - x1
    dy = y2 - y1
    fraction = try_divide((x - x1) * dx + (y - y1) * dy, dx * dx + dy * dy)
    offset_x = x - when(fraction >= 1, x2).when(
        fraction > 0, x1 + fraction * dx
    ).otherwise(x1)
    offset_y = y - when(fraction >= 1, y2).when(
        fraction > 0, y1 + fraction * dy
    ).otherwise(y1)
    return sqrt(offset_x * offset_x + offset_y * offset_y)
