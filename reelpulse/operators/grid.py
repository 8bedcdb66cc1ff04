"""Square grids that turn spatial searches into equi-joins.

Cells at level ``n`` are ``4 ** n`` degrees wide. Each object is indexed at the level that suits its
size, so a campus and a country both occupy a bounded number of cells, and a point probes one cell
per level in use.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from reelpulse.operators import bitmaps
from reelpulse.operators.sizing import with_join_hint, can_broadcast
from reelpulse.operators.skew import SAMPLE_FRACTION, salted_join
from reelpulse.session import checkpointed

CELL_KEY = ("level", "cell_x", "cell_y")

# Objects are indexed at most about this many cells from the origin, so a level and two cell
# indices fit into one 64-bit join key.
_CELL_INDEX_LIMIT = 2**24
# Candidate sizes for the Bloom filter of occupied cells, in bits per piece, and the broadcast
# cost in bytes per bit. With n bits per piece, the false positive rate is about 1/n.
_FILTER_BITS = (32, 8, 2)
_BYTES_PER_BIT = 0.5


def cell(coordinate: Column) -> Column:
    """Return the grid row or column index of a coordinate at the record's ``level``."""
    return floor(coordinate / F.pow(4.0, "level"))


def choose_grid_level(box: str, cells_per_side: str | int) -> Column:
    """Return the finest level at which a bounding box is at most ``cells_per_side`` cells wide."""
    return expr(f"""int(ceil(least(512, log2(greatest(
        greatest({box}.max_lon - {box}.min_lon, {box}.max_lat - {box}.min_lat) / {cells_per_side},
        greatest(abs({box}.min_lon), abs({box}.min_lat), 1) / {_CELL_INDEX_LIMIT}
    )) / 2)))""")


class GridIndex:
    """Indexes materialized ``CELL_KEY`` and ``piece`` rows, choosing a join strategy by size."""

    def __init__(self, pieces: DataFrame, piece_bytes: Column):
        indexed = pieces.selectExpr(
            "level", f"{_cell_key_sql(*CELL_KEY)} AS cell", "piece"
        )
        aggregates = collect_set("level"), count("*"), F.sum(piece_bytes)
        levels, self._piece_count, size_bytes = indexed.agg(*aggregates).first()
        self.pieces = indexed.drop("level")
        self.is_small = can_broadcast(pieces.sparkSession, size_bytes)
        self._point_cells = [_point_cell_key(level) for level in sorted(levels) or [0]]

    def join(
        self, points: DataFrame, pieces: DataFrame | None = None, distinct: bool = False
    ) -> DataFrame:
        """Join each point to every ``piece`` in its cells, from ``pieces`` or the whole index.

        With ``distinct``, rows are deduplicated. Rows far from all pieces are never shuffled.
        """
        pieces = self.pieces if pieces is None else pieces
        cells = explode(array(*self._point_cells)).alias("cell")
        probes = points.select("*", cells)
        if distinct or not self.is_small:
            probes = self._in_occupied_cells(probes)
        if distinct:
            probes = probes.distinct()
        if self.is_small:
            return probes.join(broadcast(pieces), "cell").drop("cell")
        sample = points.sample(SAMPLE_FRACTION, seed=0).select(cells)
        return salted_join(probes, pieces, ["cell"], "inner", sample).drop("cell")

    def attach(self, points: DataFrame) -> DataFrame:
        """Add the ``pieces`` in each point's cells as one array, without shuffling the points.

        Use only with a broadcastable grid, whose size also bounds the pieces per cell. The
        per-level joins reuse one broadcast.
        """
        joined, piece_arrays = points, []
        for i, point_cell in enumerate(self._point_cells):
            lookup = with_join_hint(
                self._cells.toDF(f"_cell{i}", f"_found{i}"), self.is_small
            )
            joined = joined.join(lookup, point_cell == col(f"_cell{i}"), "left")
            piece_arrays.append(coalesce(f"_found{i}", array()))
        return joined.select(*points.columns, concat(*piece_arrays).alias("pieces"))

    @cached_property
    def _cells(self) -> DataFrame:
        """Pieces grouped by cell, checkpointed to avoid regrouping them for every micro-batch."""
        return checkpointed(
            self.pieces.groupBy("cell").agg(sort_array(collect_list("piece")))
        )

    def _in_occupied_cells(self, probes: DataFrame) -> DataFrame:
        """Drop most rows whose ``cell`` has no pieces, if a Bloom filter can be broadcast."""
        for bits_per_piece in _FILTER_BITS:
            num_bits = bits_per_piece * self._piece_count + 1
            if can_broadcast(probes.sparkSession, num_bits * _BYTES_PER_BIT):
                bit_index = pmod(xxhash64("cell"), lit(num_bits))
                bloom_filter = broadcast(
                    bitmaps.pack_bitmaps(self.pieces, [], bit_index)
                )
                return probes.join(bloom_filter, bitmaps.holds(bit_index), "left_semi")
        return probes


def _cell_key_sql(level: str | int, x: str, y: str) -> str:
    return f"(bigint({level}) * {4 * _CELL_INDEX_LIMIT} + {x}) * {4 * _CELL_INDEX_LIMIT} + {y}"


def _point_cell_key(level: int) -> Column:
    """Return a point's cell key at ``level``, or null for null, NaN or out-of-range coordinates."""
    x, y = (f"{name} / pow(4, {level})" for name in ("longitude", "latitude"))
    key = _cell_key_sql(level, f"floor({x})", f"floor({y})")
    return expr(
        f"CASE WHEN greatest(abs({x}), abs({y})) < {2 * _CELL_INDEX_LIMIT} THEN {key} END"
    )
