"""Archive reprocessing: backfills, retagging, count corrections and replay to the raw topic."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, unix_date, when

from reelpulse.defaults import ALERT_THRESHOLD, WINDOW
from reelpulse.functions.ratings import is_alert, is_known_city
from reelpulse.functions.times import DAY, floor_time, shift_time, slot_start, utc_date
from reelpulse.operators.counts import count_ratings
from reelpulse.operators.coverage import PieceIndex, ShapeIndex
from reelpulse.operators.messages import (
    COUNT_FIELDS,
    WINDOW_KEY,
    serialize_message,
    serialize_rating,
    window_key,
)
from reelpulse.operators.shapes import cities
from reelpulse.session import checkpointed, new_run_folder
from reelpulse.sources.tables import read_table
from reelpulse.sources.topics import FolderTopic, Topic, get_header, headers
from reelpulse.sources.versioned import VersionedTable


def compute_window_rates(
    archive: DataFrame, window: timedelta = WINDOW, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Compute the count and alert flag per stored city (including null) and non-empty window."""
    window_start = floor_time("ingest_ts", window).alias("window_start")
    timestamped = archive.filter(isnotnull("ingest_ts"))
    return count_ratings(
        timestamped, "city", window_start, name="ratings_per_minute"
    ).select(
        "city",
        "window_start",
        shift_time("window_start", window).alias("window_end"),
        utc_date("window_start").alias("window_date"),
        "ratings_per_minute",
        coalesce(is_alert(threshold), lit(False)).alias("is_alert"),
    )


def backfill(
    archive: DataFrame,
    rates_path: str,
    dates: tuple[date, date] | None = None,
    window: timedelta = WINDOW,
    threshold: int = ALERT_THRESHOLD,
) -> VersionedTable:
    """Recompute and overwrite date partitions of a rates table, leaving the others unchanged.

    ``dates`` is the inclusive range to backfill. Dates in it with no archived ratings end up
    empty. By default, all dates that have archived ratings are backfilled.
    """
    if DAY % window:
        raise ValueError("a day must be a whole number of windows")
    backfill_dates = []
    if dates:
        first_date, last_date = dates
        backfill_dates = [
            first_date + offset * DAY
            for offset in range((last_date - first_date).days + 1)
        ]
        start, end = (
            slot_start(unix_date(lit(day)), DAY)
            for day in (first_date, last_date + DAY)
        )
        archive = archive.filter((col("ingest_ts") >= start) & (col("ingest_ts") < end))
    rates = VersionedTable(archive.sparkSession, rates_path, partition_by="window_date")
    rates.replace_partitions(
        compute_window_rates(archive, window, threshold), emptied=backfill_dates
    )
    return rates


def retag(
    archive: DataFrame, city_shapes: DataFrame, destination: VersionedTable
) -> DataFrame:
    """Write a deduplicated, retagged archive and return the ratings whose city changed.

    The new version keeps the previous tag as ``old_city``, so the result only reads three of its
    columns instead of tagging or joining the archive a second time.
    """
    columns = archive.drop("old_city").columns
    ratings = archive.select(*columns).distinct().withColumnRenamed("city", "old_city")
    destination.overwrite(
        ShapeIndex(cities(city_shapes)).tag(ratings).select(*columns, "old_city")
    )
    changed = destination.read().filter(~col("city").eqNullSafe(col("old_city")))
    return changed.select("rating_id", "old_city", col("city").alias("new_city"))


def compute_count_corrections(
    archive: DataFrame, spatial_index: PieceIndex, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return the (city, minute) counts that change when the archive is retagged.

    ``alert_change`` gives the effect on the alert: 'raised', 'withdrawn', 'kept' or 'none'.
    """
    timestamped = archive.filter(isnotnull("ingest_ts"))
    points = timestamped.select(
        "rating_id", "city", "longitude", "latitude", "ingest_ts"
    )
    window_start = floor_time("ingest_ts", WINDOW).alias("window_start")
    transition_counts = count_ratings(
        spatial_index.tag(points, "new_city"), "city", "new_city", window_start
    )
    unpivoted_counts = expr(
        "stack(2, city, ratings, 0L, new_city, 0L, ratings) AS (city, old, new)"
    )
    had_alert, has_alert = (
        is_known_city() & (col(count_col) > threshold)
        for count_col in ("old_count", "new_count")
    )
    alert_change = (
        when(had_alert & has_alert, "kept")
        .when(had_alert, "withdrawn")
        .when(has_alert, "raised")
    )
    return (
        transition_counts.select("window_start", unpivoted_counts)
        .groupBy(*WINDOW_KEY)
        .agg(F.sum("old").alias("old_count"), F.sum("new").alias("new_count"))
        .filter(col("old_count") != col("new_count"))
        .withColumn("alert_change", alert_change.otherwise("none"))
    )


def publish_corrections(
    corrections: DataFrame, aggregates_topic: Topic, alert_changes_topic: Topic
) -> None:
    """Publish corrected counts (including zeros) and alert changes to their respective topics."""
    counts = corrections.withColumns(
        {
            "window_end": shift_time("window_start", WINDOW),
            "ratings_per_minute": col("new_count"),
        }
    )
    aggregates_topic.publish(
        counts.select(window_key(), serialize_message(*COUNT_FIELDS))
    )
    changed_alerts = counts.filter(col("alert_change").isin("raised", "withdrawn"))
    alert_changes_topic.publish(
        changed_alerts.select(
            window_key(), serialize_message(*COUNT_FIELDS, "alert_change")
        )
    )


def republish(archive: DataFrame, raw_topic: Topic) -> None:
    """Replay deduplicated ratings as unkeyed messages with their original timestamps and IDs."""
    messages = archive.distinct().select(
        col("ingest_ts").alias("msg_ts"),
        serialize_rating(),
        headers(rating_id=col("rating_id")),
    )
    raw_topic.publish(messages)


def rates_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a rates table from the full archive and return its rows."""
    archive = read_table(spark, data_dir, "rating_archive")
    return backfill(archive, new_run_folder(spark, "rates")).read()


def archive_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived ratings whose city changes under the current boundaries."""
    return retag(
        read_table(spark, data_dir, "rating_archive"),
        read_table(spark, data_dir, "city_shapes"),
        VersionedTable(spark, new_run_folder(spark, "archive")),
    )


def boundary_change_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the minute count and alert corrections for the current boundaries."""
    folder = new_run_folder(spark, "corrections")
    spatial_index = ShapeIndex(cities(read_table(spark, data_dir, "city_shapes")))
    archive = read_table(spark, data_dir, "rating_archive")
    corrections = checkpointed(compute_count_corrections(archive, spatial_index))
    topics = (
        FolderTopic(spark, f"{folder}/{name}")
        for name in ("aggregates", "alert-changes")
    )
    publish_corrections(corrections, *topics)
    return corrections


def archive_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive to a new raw topic and return its messages."""
    raw_topic = FolderTopic(spark, new_run_folder(spark, "raw"))
    republish(read_table(spark, data_dir, "rating_archive"), raw_topic)
    return raw_topic.read().select(
        get_header("rating_id").cast("bigint").alias("rating_id"),
        "msg_ts",
        col("msg_value").cast("string"),
    )
