"""Approximate point-in-polygon tagging without per-point geometry tests.

Each point is snapped to the nearest of a set of evenly spaced latitude scanlines. On a scanline,
every shape reduces to a few longitude spans, so a tag costs one hash lookup and a few comparisons.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    greatest,
    inline_outer,
    lead,
    least,
    octet_length,
    row_number,
    sequence,
    size,
    struct,
    when,
)

from reelpulse.defaults import BOUNDARY_ACCURACY
from reelpulse.functions.geometry import edges, finite_or_null
from reelpulse.operators.coverage import label_or_unknown
from reelpulse.operators.shapes import rings
from reelpulse.operators.skew import broadcast_or_salted_join
from reelpulse.session import checkpointed

_SPAN_BYTES = 96


def tag_approximately(
    points: DataFrame,
    shapes: DataFrame,
    tolerance: float = BOUNDARY_ACCURACY,
    output_col: str = "city",
) -> DataFrame:
    """Add ``output_col``, each point's tag after snapping it by at most ``tolerance`` degrees.

    The size of the span table only determines whether a broadcast or a salted join is used.
    """
    spacing = 2.0 ** math.floor(math.log2(2 * tolerance))
    span = struct("rank", "label", "west", "east")
    span_index = checkpointed(
        _build_scanline_spans(shapes, spacing)
        .withColumn("degree", explode(sequence(floor("west"), floor("east"))))
        .groupBy(struct("line", "degree").alias("place"))
        .agg(collect_list(span).alias("spans"))
    )
    row_bytes = _SPAN_BYTES * size("spans") + octet_length(concat_ws("", "spans.label"))
    line = floor(finite_or_null("latitude") / spacing)
    degree = floor(finite_or_null("longitude"))
    keyed_points = points.withColumn(
        "place", struct(line.alias("line"), degree.alias("degree"))
    )
    containing_spans = F.filter(
        "spans", lambda s: col("longitude").between(s.west, s.east)
    )
    return (
        broadcast_or_salted_join(keyed_points, span_index, "place", row_bytes, "left")
        .select(*points.columns, inline_outer(array(array_min(containing_spans))))
        .select(*points.columns, label_or_unknown().alias(output_col))
    )


def _build_scanline_spans(shapes: DataFrame, spacing: float) -> DataFrame:
    """Return the ``west`` to ``east`` intervals where each ``line`` lies inside each polygon."""
    edge = col("edge")
    start_line = ceil(least(edge.y1, edge.y2) / spacing - 0.5)
    stop_line = ceil(greatest(edge.y1, edge.y2) / spacing - 0.5)
    edge_fraction = ((col("line") + 0.5) * spacing - edge.y1) / (edge.y2 - edge.y1)
    crossings = (
        rings(shapes)
        .withColumn("edge", explode(edges("ring")))
        .filter(start_line < stop_line)
        .withColumn("line", explode(sequence(start_line, stop_line - 1)))
        .withColumn("west", edge.x1 + edge_fraction * (edge.x2 - edge.x1))
    )
    ring_window = Window.partitionBy("rank", "polygon_no", "line", "ring_no").orderBy(
        "west"
    )
    enters_ring = row_number().over(ring_window) % 2 == 1
    # Entering the exterior ring or leaving a hole increments the depth; the reverse decrements it.
    depth_delta = when(enters_ring == (col("ring_no") == 0), 1).otherwise(-1)
    polygon_window = Window.partitionBy("rank", "polygon_no", "line").orderBy(
        "west", "step"
    )
    depth = F.sum("step").over(polygon_window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        crossings.withColumn("step", depth_delta)
        .withColumns({"depth": depth, "east": lead("west").over(polygon_window)})
        .filter(col("depth") > 0)
        .select("rank", "label", "line", "west", "east")
    )
