"""Brute-force reference implementations for testing the spatial operators."""

import math
from collections.abc import Mapping
from itertools import pairwise


def covers(polygons: list, x: float | None, y: float | None) -> bool:
    """Return whether a point is on any ring, or inside an exterior ring and outside its holes."""
    if x is None or y is None or not math.isfinite(x + y):
        return False
    return any(
        any(_is_on_ring(ring, x, y) for ring in rings)
        or (
            _is_inside_ring(rings[0], x, y)
            and not any(_is_inside_ring(hole, x, y) for hole in rings[1:])
        )
        for rings in polygons
    )


def first_covering_rank(
    shapes: Mapping[int, list], x: float | None, y: float | None
) -> int | None:
    """Return the lowest rank whose shape covers a point, or None if no shape does."""
    return next((rank for rank in sorted(shapes) if covers(shapes[rank], x, y)), None)


def boundary_distance(polygons: list, x: float, y: float) -> float:
    """Return the distance from a point to the nearest polygon edge."""
    edges = [edge for rings in polygons for ring in rings for edge in pairwise(ring)]
    return min(
        _edge_distance(complex(*a), complex(*b), complex(x, y)) for a, b in edges
    )


def _is_on_ring(ring: list, x: float, y: float) -> bool:
    return any(
        min(y1, y2) <= y <= max(y1, y2)
        and min(x1, x2) <= x <= max(x1, x2)
        and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
        for (x1, y1), (x2, y2) in pairwise(ring)
    )


def _is_inside_ring(ring: list, x: float, y: float) -> bool:
    ray_crossings = [
        x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
        for (x1, y1), (x2, y2) in pairwise(ring)
        if (y1 > y) != (y2 > y)
    ]
    return sum(ray_crossings) % 2 == 1


def _edge_distance(a: complex, b: complex, point: complex) -> float:
    projection_factor = 0 if a == b else min(1, max(0, ((point - a) / (b - a)).real))
    return abs(point - (a + projection_factor * (b - a)))
