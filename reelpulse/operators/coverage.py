"""Exact point-in-polygon joins.

Shapes are split by grid cell into *pieces*. A piece stores the few edges that touch its cell and
one parity bit per ring that summarizes all other edges. Testing a point therefore costs about the
same for a rectangle as for a coastline, and almost nothing in a cell with no edges.

The parity bit comes from ray casting: a point is inside a ring if a ray cast due east crosses an
odd number of edges. An edge entirely east of the cell is crossed if exactly one endpoint is north
of the point. Over a chain of such edges the shared endpoints cancel out, leaving those where the
ring exits the cell's column. Endpoints whose edge passes north of the cell always count and make
up the parity bit. Those whose edge touches the cell are flagged there as ``exits``.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    octet_length,
    sequence,
    struct,
    when,
    zeroifnull,
)

from reelpulse.defaults import UNKNOWN_CITY
from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.geometry import bounds, edges
from reelpulse.operators.grid import CELL_KEY, GridIndex, cell, choose_grid_level
from reelpulse.operators.ordered import earliest
from reelpulse.operators.shapes import rings
from reelpulse.operators.skew import SAMPLE_FRACTION, salted_join
from reelpulse.session import checkpointed

_POINT_COLUMNS = ("longitude", "latitude")
_RING_KEY = ("rank", "label", "polygon_no", "ring_no")

# Positive if the row's point lies left of the edge, and zero if it is collinear with it.
_CROSS_PRODUCT_SQL = (
    "((e.x2 - e.x1) * (latitude - e.y1) - (e.y2 - e.y1) * (longitude - e.x1))"
)
# Whether the point is inside `ring`, or null if it lies on one of the edges.
_INSIDE_RING_SQL = f"""
    aggregate(ring.edges, ring.bit, (inside, e) ->
        (inside != (e.exits AND e.y2 > latitude)) != CASE
            WHEN latitude < least(e.y1, e.y2) OR latitude > greatest(e.y1, e.y2) THEN false
            WHEN {_CROSS_PRODUCT_SQL} = 0 AND longitude >= e.x1 AND longitude <= e.x2 THEN NULL
            WHEN (e.y1 > latitude) = (e.y2 > latitude) THEN false
            ELSE ({_CROSS_PRODUCT_SQL} > 0) = (e.y2 > latitude)
        END)
"""
# Whether `piece` covers the point: it is on a ring, or inside an exterior ring but not its holes.
_COVERS_SQL = f"""
    exists(piece.polygons, polygon ->
        (aggregate(polygon, 0, (depth, ring) -> depth + ring.sign * int({_INSIDE_RING_SQL})) > 0)
        IS NOT FALSE)
"""
# The lowest-ranked of `pieces` that covers the point. Most points need no geometry test.
_FIRST_MATCH_SQL = f"""CASE
    WHEN size(pieces) = 1 AND pieces[0].fills THEN
        named_struct('rank', pieces[0].rank, 'label', pieces[0].label)
    WHEN size(pieces) > 0 THEN
        aggregate(pieces, CAST(NULL AS STRUCT<rank: BIGINT, label: STRING>), (best, piece) ->
            if((best IS NULL OR piece.rank < best.rank) AND (piece.fills OR {_COVERS_SQL}),
               named_struct('rank', piece.rank, 'label', piece.label), best))
END"""


class PieceIndex:
    """Matches ``longitude`` and ``latitude`` rows to covering shapes, using materialized pieces.

    Boundaries count as inside, including those of holes. Null, NaN and infinite coordinates never
    match.
    """

    def __init__(self, pieces: DataFrame):
        piece_bytes_sql = "160 + 56 * size(flatten(flatten(piece.polygons).edges))"
        label_bytes = zeroifnull(octet_length("piece.label"))
        self._grid = GridIndex(pieces, expr(piece_bytes_sql) + label_bytes)

    @property
    def is_broadcast(self) -> bool:
        """Whether the index is small enough to broadcast, so streaming queries can also use it."""
        return self._grid.is_small

    def all_covers(self, points: DataFrame, distinct: bool = False) -> DataFrame:
        """Return one row per point and covering shape, with the shape's ``rank`` and ``label``.

        With ``distinct``, rows are deduplicated, which shuffles only those near a shape.
        """
        return _filter_covered_points(self._grid.join(points, distinct=distinct))

    def first_covers(self, points: DataFrame, *keys: str) -> DataFrame:
        """Return the distinct ``keys`` of covered points, each with its lowest-``rank`` match."""
        matches = _filter_covered_points(
            self._grid.join(points, self._unhidden_pieces, distinct=True)
        )
        return earliest(matches.select(*keys, "rank", "label"), keys, ["rank"])

    def with_first_cover(self, points: DataFrame) -> DataFrame:
        """Add ``rank`` and ``label`` of each row's lowest-ranked covering shape, or nulls."""
        if self.is_broadcast:
            matched = self._grid.attach(points).withColumn(
                "_match", expr(_FIRST_MATCH_SQL)
            )
            return matched.select(*points.columns, "_match.rank", "_match.label")
        first_matches = checkpointed(
            self.first_covers(points.select(*_POINT_COLUMNS), *_POINT_COLUMNS)
        )
        matched = salted_join(
            points,
            first_matches,
            _POINT_COLUMNS,
            "left",
            points.sample(SAMPLE_FRACTION, seed=0),
        )
        return matched.select(*points.columns, "rank", "label")

    def tag(self, points: DataFrame, name: str = "city") -> DataFrame:
        """Add the label of each point's lowest-ranked match as ``name``, or ``UNKNOWN_CITY``."""
        return self.with_first_cover(points).select(
            *points.columns, label_or_unknown().alias(name)
        )

    @cached_property
    def _unhidden_pieces(self) -> DataFrame:
        """The pieces left after pruning those ranked after a piece that fills their whole cell.

        This keeps the number of candidates per point low, however many shapes overlap.
        """
        pieces = self._grid.pieces
        full_cells = (
            pieces.filter("piece.fills")
            .groupBy("cell")
            .agg(F.min("piece.rank").alias("top"))
        )
        joined = pieces.join(full_cells.hint("merge"), "cell", "left")
        return checkpointed(
            joined.filter("top IS NULL OR piece.rank <= top").drop("top")
        )


class ShapeIndex(PieceIndex):
    """An index that splits shapes into pieces at construction time."""

    def __init__(self, shapes: DataFrame, resolution: float = 1.0):
        super().__init__(checkpointed(split_shapes_by_cell(shapes, resolution)))


def label_or_unknown() -> Column:
    """Return the matched ``label``, even if null, or ``UNKNOWN_CITY`` if there is no match."""
    return when(isnotnull("rank"), col("label")).otherwise(UNKNOWN_CITY)


def _filter_covered_points(candidates: DataFrame) -> DataFrame:
    covered = candidates.filter(f"piece.fills OR {_COVERS_SQL}")
    return covered.select("*", "piece.rank", "piece.label").drop("piece")


def split_shapes_by_cell(shapes: DataFrame, resolution: float = 1.0) -> DataFrame:
    """Return one ``piece`` per shape and cell, with GeoJSON-style ``polygons`` limited to the cell.

    Rings with more edges get a finer grid, and each shape uses the coarsest level of its rings.
    ``resolution`` scales the number of cells across a shape. The default suits shapes that each
    cover many points; a lower value builds a smaller index faster and suits many small shapes.
    """
    ring_level = choose_grid_level(
        "box", f"({resolution} * least(greatest(2 * sqrt(size(ring)), 8), 128))"
    )
    rings_with_level = (
        rings(shapes)
        .withColumn("box", prevent_inlining(bounds("ring")))
        .withColumn("level", F.max(ring_level).over(Window.partitionBy("rank")))
    )
    ring = expr("struct(if(ring_no = 0, 1, -1) AS sign, bit, edges)")
    return (
        _with_inner_cells(_find_border_cells(rings_with_level))
        .groupBy("rank", "label", *CELL_KEY, "polygon_no")
        .agg(
            collect_list(ring).alias("rings"),
            expr("bool_and(ring_no = 0 AND size(edges) = 0) AS fills"),
        )
        .groupBy("rank", "label", *CELL_KEY)
        .agg(bool_or("fills").alias("fills"), collect_list("rings").alias("polygons"))
        .select(*CELL_KEY, struct("rank", "label", "fills", "polygons").alias("piece"))
    )


def _find_border_cells(rings_df: DataFrame) -> DataFrame:
    """Collect edges per ring and cell, and count those that flip the parity of the cells below."""
    edge = col("edge")
    max_cell_x = cell(edge.x2)
    min_cell_y = cell(least(edge.y1, edge.y2))
    exits_column = col("cell_x") < max_cell_x
    return (
        rings_df.select(*_RING_KEY, "level", explode(edges("ring")).alias("edge"))
        .withColumn("cell_x", explode(sequence(cell(edge.x1), max_cell_x)))
        .withColumn(
            "cell_y", explode(sequence(min_cell_y, cell(greatest(edge.y1, edge.y2))))
        )
        .groupBy(*_RING_KEY, *CELL_KEY)
        .agg(
            collect_list(edge.withField("exits", exits_column)).alias("edges"),
            count_if(exits_column & (col("cell_y") == min_cell_y)).alias("flips"),
        )
    )


def _with_inner_cells(border_cells: DataFrame) -> DataFrame:
    """Scan each ring's grid columns north to south, setting ``bit`` and adding interior cells."""
    window = Window.partitionBy(*_RING_KEY, "cell_x").orderBy(desc("cell_y"))
    scanned = border_cells.withColumns(
        {"flipped": F.sum("flips").over(window), "next_y": lead("cell_y").over(window)}
    )
    explode_sql = (
        "explode(sequence(if(flipped % 2 = 1, next_y + 1, cell_y), cell_y)) AS y"
    )
    return scanned.selectExpr("*", explode_sql).selectExpr(
        *_RING_KEY,
        "level",
        "cell_x",
        "y AS cell_y",
        "y < cell_y OR (flipped - flips) % 2 = 1 AS bit",
        "if(y < cell_y, array(), edges) AS edges",
    )
