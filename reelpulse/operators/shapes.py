"""Parse GeoJSON boundaries into the ``(rank, label, polygons)`` rows used by spatial operators."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, posexplode, when

from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.geometry import parse_geojson_polygons, is_well_formed
from reelpulse.session import get_fixed_partition_count


def parse_shapes(df: DataFrame, rank_col: str, label_col: str) -> DataFrame:
    """Parse each row's ``geojson`` into ``polygons``, which is null for malformed shapes.

    ``rank_col`` is a unique integer column; the lowest rank takes priority where shapes overlap.
    Shapes are repartitioned by rank, so downstream edge processing needs no further shuffle.
    """
    renamed = df.select(
        col(rank_col).alias("rank"), col(label_col).alias("label"), "geojson"
    )
    repartitioned = renamed.repartition(
        get_fixed_partition_count(df.sparkSession), "rank"
    )
    valid_polygons = when(is_well_formed("polygons"), col("polygons"))
    parsed = repartitioned.withColumn("polygons", parse_geojson_polygons("geojson"))
    return parsed.withColumn("polygons", prevent_inlining(valid_polygons))


def cities(city_shapes: DataFrame) -> DataFrame:
    """Parse a table with the ``city_shapes`` schema, dropping malformed shapes."""
    return parse_shapes(city_shapes, "city_rank", "city").filter(isnotnull("polygons"))


def parse_zones(zone_shapes: DataFrame) -> DataFrame:
    """Parse a table with the ``zone_shapes`` schema, dropping malformed shapes."""
    return parse_shapes(zone_shapes, "zone_id", "zone_name").filter(
        isnotnull("polygons")
    )


def rings(shapes: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode to one row per ``ring``, with ``polygon_no`` and ``ring_no`` (0 is the exterior)."""
    shape_cols = ["rank", "label", *extra_cols]
    polygons = shapes.select(
        *shape_cols, posexplode("polygons").alias("polygon_no", "rings")
    )
    return polygons.select(
        *shape_cols, "polygon_no", posexplode("rings").alias("ring_no", "ring")
    )
