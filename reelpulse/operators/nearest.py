"""Find the nearest shape within a maximum distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    octet_length,
    sequence,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.geometry import bounds, distance_to_edge, edges
from reelpulse.operators.coverage import ShapeIndex
from reelpulse.operators.grid import GridIndex, cell, choose_grid_level
from reelpulse.operators.shapes import rings
from reelpulse.session import checkpointed

# Boundaries are indexed in runs of consecutive edges. These limit the number of edges per run
# and, approximately, the number of grid cells a run spans along each axis.
_EDGES_PER_RUN = 16
_CELLS_PER_SIDE = 8


def with_nearest_shape(points: DataFrame, shapes: DataFrame, reach: float) -> DataFrame:
    """Add the nearest shape's ``distance``, ``rank`` and ``label`` to each distinct point row.

    Distance is planar, in degrees, and 0 inside a shape. Ties go to the lowest rank. All three are
    null if no shape is within ``reach``. Each point is joined only to nearby edge runs.
    """
    x = col("longitude")
    y = col("latitude")
    box = col("piece.box")
    interior_matches = (
        ShapeIndex(shapes).all_covers(points).withColumn("distance", lit(0.0))
    )
    edge_matches = (
        _build_edge_index(shapes, reach)
        .join(points)
        .filter(
            x.between(box.min_lon, box.max_lon) & y.between(box.min_lat, box.max_lat)
        )
        .select("*", "piece.rank", "piece.label", explode("piece.edges").alias("edge"))
        .groupBy(*points.columns, "rank", "label")
        .agg(F.min(distance_to_edge("edge", "longitude", "latitude")).alias("distance"))
    )
    candidate = when(col("distance") <= reach, struct("distance", "rank", "label"))
    return (
        points.unionByName(
            interior_matches.unionByName(edge_matches), allowMissingColumns=True
        )
        .groupBy(*points.columns)
        .agg(F.min(candidate).alias("nearest"))
        .select(*points.columns, "nearest.*")
    )


def _build_edge_index(shapes: DataFrame, reach: float) -> GridIndex:
    """Index runs of consecutive ``edges`` by every grid cell their buffered ``box`` intersects."""
    starts = sequence(lit(1), size("ring") - 1, lit(_EDGES_PER_RUN))
    paths = transform(starts, lambda start: F.slice("ring", start, _EDGES_PER_RUN + 1))
    # Buffer by slightly more than `reach` so rounding cannot drop a point at exactly that distance.
    margin, box = reach * 1.001, col("box")
    buffered_box = struct(
        (box.min_lon - margin).alias("min_lon"),
        (box.min_lat - margin).alias("min_lat"),
        (box.max_lon + margin).alias("max_lon"),
        (box.max_lat + margin).alias("max_lat"),
    )
    edge_runs = (
        rings(shapes)
        .select("rank", "label", explode(paths).alias("path"))
        .withColumn("box", prevent_inlining(bounds("path")))
        .select(
            "rank", "label", buffered_box.alias("box"), edges("path").alias("edges")
        )
        .withColumn("level", choose_grid_level("box", _CELLS_PER_SIDE))
        .withColumn("cell_x", explode(sequence(cell(box.min_lon), cell(box.max_lon))))
        .withColumn("cell_y", explode(sequence(cell(box.min_lat), cell(box.max_lat))))
        .withColumn("piece", struct("rank", "label", "box", "edges"))
    )
    label_bytes = zeroifnull(octet_length("piece.label"))
    return GridIndex(
        checkpointed(edge_runs), 128 + 48 * size("piece.edges") + label_bytes
    )
