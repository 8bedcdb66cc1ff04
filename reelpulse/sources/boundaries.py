"""City boundaries, validated and split by grid cell once and reused across tagging jobs and runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from reelpulse.operators.coverage import PieceIndex, split_shapes_by_cell
from reelpulse.operators.shapes import parse_shapes
from reelpulse.sources.batches import cached
from reelpulse.sources.versioned import VersionedTable


class BoundaryStore:
    """Stores parsed shapes and, for valid ones, the per-cell pieces used for point lookups."""

    def __init__(self, spark: SparkSession, path: str):
        self._shapes = VersionedTable(spark, f"{path}/shapes")
        self._pieces = VersionedTable(spark, f"{path}/pieces")
        self._index: PieceIndex | None = None
        self._indexed_version: int | None = None

    def is_loaded(self) -> bool:
        """Return whether any boundaries have been stored."""
        return self._pieces.version() > 0

    def load(self, city_shapes: DataFrame) -> None:
        """Overwrite the boundaries from a ``city_shapes`` table. Running jobs are unaffected."""
        with cached(
            parse_shapes(city_shapes, "city_rank", "city").drop("geojson")
        ) as parsed_df:
            self._shapes.overwrite(
                parsed_df.withColumnsRenamed({"rank": "city_rank", "label": "city"})
            )
            self._pieces.overwrite(
                split_shapes_by_cell(parsed_df.filter(isnotnull("polygons")))
            )

    def shapes(self) -> DataFrame:
        """Return ``city_rank``, ``city`` and ``polygons`` (null for invalid shapes)."""
        return self._shapes.read()

    def unusable(self) -> DataFrame:
        """Return ``city_rank`` and ``city`` for the shapes that tagging skips, ordered by rank."""
        return (
            self.shapes()
            .filter(isnull("polygons"))
            .drop("polygons")
            .orderBy("city_rank")
        )

    def index(self) -> PieceIndex:
        """Return the spatial index for tagging, without parsing or splitting the shapes again.

        The index is cached and shared across jobs until the boundaries are overwritten, so pieces
        are measured and grouped only once.
        """
        version = self._pieces.version()
        if version != self._indexed_version:
            self._index, self._indexed_version = (
                PieceIndex(self._pieces.read()),
                version,
            )
        return self._index
