"""Simplify boundaries until no more vertices can be removed.

Each pass tests every second remaining vertex, vectorized over all rings in a batch. A vertex is
removed if all original vertices between its two neighbours are within tolerance of the replacement
segment. Vertices tested in the same pass are never adjacent, so their checks are independent.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    flatten,
    isnotnull,
    size,
    struct,
    to_json,
    when,
)

from reelpulse.defaults import BOUNDARY_ACCURACY
from reelpulse.functions.strict_json import parse_json_strict
from reelpulse.operators.shapes import parse_shapes

_MIN_RING_POSITIONS = 4


def simplify_shapes(
    df: DataFrame, rank_col: str, label_col: str, tolerance: float = BOUNDARY_ACCURACY
) -> DataFrame:
    """Simplify the well-formed shapes in a shape table, dropping malformed rows.

    Every removed vertex is within ``tolerance`` of the result. Geometry type and polygon and ring
    structure are preserved, and each ring keeps its endpoints and at least four positions. Returns
    the table's three columns followed by ``positions_before`` and ``positions_after``.
    """

    @arrow_udf("array<array<array<array<double>>>>")
    def simplify_polygons(shapes: pa.Array) -> pa.Array:
        polygons = shapes.flatten()
        return _build_list_array_like(
            shapes,
            _build_list_array_like(
                polygons, _simplify_rings(polygons.flatten(), tolerance)
            ),
        )

    def count_positions(polygons_col: str) -> Column:
        return size(flatten(flatten(polygons_col)))

    def to_geojson(coordinates: Column) -> Column:
        return to_json(struct("type", coordinates.alias("coordinates")))

    simplified = col("thinned")
    geojson = when(col("type") == "Polygon", to_geojson(simplified[0])).otherwise(
        to_geojson(simplified)
    )
    return (
        parse_shapes(df, rank_col, label_col)
        .filter(isnotnull("polygons"))
        .withColumn(
            "type", parse_json_strict(col("geojson"), "struct<type: string>").type
        )
        .withColumn("thinned", simplify_polygons("polygons"))
        .select(
            col("rank").alias(rank_col),
            col("label").alias(label_col),
            geojson.alias("geojson"),
            count_positions("polygons").alias("positions_before"),
            count_positions("thinned").alias("positions_after"),
        )
    )


def _simplify_rings(rings: pa.Array, tolerance: float) -> pa.Array:
    positions = rings.flatten()
    sizes = pc.list_value_length(rings).to_numpy().copy()
    x, y = (pc.list_element(positions, axis).to_numpy() for axis in (0, 1))
    points = x + 1j * y
    all_ring_ids = np.repeat(np.arange(len(rings)), sizes)
    retained = np.arange(len(points))
    parity = 0
    unchanged_passes = 0
    while unchanged_passes < 2:
        ring_ids = all_ring_ids[retained]
        vertex_idx = np.arange(len(retained)) - np.searchsorted(ring_ids, ring_ids)
        candidates = np.flatnonzero(
            (vertex_idx % 2 == parity)
            & (vertex_idx > 0)
            & (vertex_idx < sizes[ring_ids] - 1)
        )
        removable = candidates[
            _max_segment_errors(
                points, retained[candidates - 1], retained[candidates + 1]
            )
            <= tolerance
        ]
        prior_removals = np.arange(len(removable)) - np.searchsorted(
            ring_ids[removable], ring_ids[removable]
        )
        removable = removable[
            sizes[ring_ids[removable]] - prior_removals > _MIN_RING_POSITIONS
        ]
        np.subtract.at(sizes, ring_ids[removable], 1)
        retained = np.delete(retained, removable)
        parity = 1 - parity
        unchanged_passes = 0 if len(removable) else unchanged_passes + 1
    return _build_list_array(sizes, positions.take(retained))


def _max_segment_errors(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the maximum distance from each segment to the points between its endpoints."""
    counts = ends - starts - 1
    offsets = np.cumsum(counts) - counts
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    interior_idx = np.arange(len(segment_ids)) + (starts + 1 - offsets)[segment_ids]
    displacement = points[interior_idx] - points[starts][segment_ids]
    direction = (points[ends] - points[starts])[segment_ids]
    projection = (displacement / np.where(direction == 0, 1, direction)).real.clip(0, 1)
    return np.maximum.reduceat(np.abs(displacement - projection * direction), offsets)


def _build_list_array_like(template: pa.Array, values: pa.Array) -> pa.Array:
    return _build_list_array(pc.list_value_length(template).to_numpy(), values)


def _build_list_array(sizes: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
