"""Readers for landing folders written by external programs: feed responses and city boundaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, replace, url_decode

from reelpulse.sources.batches import file_reader


def stream_response_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a poller's JSON Lines logs of ``poll_id`` and raw ``response_body``.

    This layout suits high-volume feeds because each file holds many responses.
    """
    return (
        file_reader(spark).schema("poll_id bigint, response_body string").json(folder)
    )


def stream_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files named ``<poll_id>.json``, each containing one raw response."""
    files_df = file_reader(spark).text(folder, wholetext=True, pathGlobFilter="*.json")
    return files_df.select(
        _file_stem().try_cast("long").alias("poll_id"),
        col("value").alias("response_body"),
    )


def read_shape_files(
    spark: SparkSession, folder: str, cities: Sequence[str]
) -> DataFrame:
    """Read files named ``<city>.geojson`` into a DataFrame with the ``city_shapes`` schema.

    The order of ``cities`` sets the match priority. A city without a file gets a null geometry so
    that it is reported as unusable. Files for unlisted cities are ignored.
    """
    files_df = spark.read.text(folder, wholetext=True, pathGlobFilter="*.geojson")
    geometries_df = files_df.select(
        _file_stem().alias("city"), col("value").alias("geojson")
    )
    ranks_df = spark.createDataFrame(
        list(enumerate(cities, 1)), "city_rank bigint, city string"
    )
    return ranks_df.join(geometries_df, "city", "left").select(
        "city_rank", "city", "geojson"
    )


def _file_stem() -> Column:
    """Return the source file name without its extension, decoded from Spark's URI encoding."""
    escaped = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return regexp_replace(url_decode(escaped), r"\.[^.]*\z", "")
