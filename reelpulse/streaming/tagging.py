"""Tag feed ratings with their city and publish them to the raw topic."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.defaults import UNKNOWN_CITY
from reelpulse.functions.strict_json import TEXT, set_json_field
from reelpulse.functions.times import HOUR, floor_time, utc_date
from reelpulse.operators.counts import deduplicate_ratings
from reelpulse.operators.coverage import label_or_unknown
from reelpulse.operators.feed import (
    explode_feed_elements,
    explode_feed_ratings,
    is_successful_poll,
)
from reelpulse.operators.messages import decode, with_city
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import Batch, cached, for_each_batch
from reelpulse.sources.boundaries import BoundaryStore
from reelpulse.sources.tables import read_table, stream_table
from reelpulse.sources.topics import FolderTopic, Topic, get_header, headers
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.runner import drain

_HEALTH_KEY = ("feed_id", "hour_start", "outcome")
_HEALTH_SUM_COLUMNS = ("polls", "published", "skipped_elements", "unknown_ratings")
_MAX_NAMES_IN_WARNING = 20


@dataclass(frozen=True)
class TagLog:
    """The tag job's processed poll IDs and health metrics, partitioned by poll date."""

    polls: VersionedTable
    health: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> "TagLog":
        """Open the log tables under ``folder``."""
        return cls(
            VersionedTable(spark, f"{folder}/polls", "poll_date"),
            VersionedTable(
                spark, f"{folder}/health", "poll_date", _aggregate_health_metrics
            ),
        )

    def report(self) -> DataFrame:
        """Return the published and skipped counts so far, by feed, hour and poll outcome.

        The outcome is 'no_response', 'http_error', 'bad_body' or 'ok'. Non-object elements are
        skipped. ``unknown_ratings`` counts published ratings not covered by any shape.
        """
        return self.health.read().drop("poll_date")


def tag_job(
    polls: DataFrame, boundaries: BoundaryStore, raw_topic: Topic, log: TagLog
) -> DataStreamWriter:
    """Publish each poll's ratings once, regardless of poll age, and record what was skipped.

    Each message is the original feed element with its city set. It has no key, uses the poll
    timestamp, and carries the poll ID and element index as headers. Poll IDs are logged last, so a
    retried micro-batch publishes the same messages.
    """
    index = boundaries.index()
    unusable = boundaries.unusable()
    names = [row.city for row in unusable.take(_MAX_NAMES_IN_WARNING)]
    unusable_count = (
        len(names) if len(names) < _MAX_NAMES_IN_WARNING else unusable.count()
    )
    if names:
        logging.getLogger(__name__).warning(
            "%d shapes are unusable, such as %s", unusable_count, names
        )

    def publish_batch(rows: DataFrame, batch: Batch) -> None:
        if log.polls.holds(batch):
            return
        new_elements = explode_feed_elements(
            _filter_new_polls(rows, log.polls), "longitude", "latitude", with_text=True
        )
        with cached(index.with_first_cover(new_elements)) as elements:
            messages = elements.filter("is_rating").select(
                col("polled_at").alias("msg_ts"),
                set_json_field(col("element"), "city", label_or_unknown()).alias(
                    "msg_value"
                ),
                headers(poll_id=col("poll_id"), element_no=col("element_no")),
            )
            raw_topic.publish(messages, batch)
            log.health.upsert(_compute_health_metrics(elements, unusable_count), batch)
            processed = elements.filter(zeroifnull("element_no") == 0).select(
                "poll_id", "poll_date"
            )
            log.polls.upsert(processed, batch)

    body = when(is_successful_poll(), col("response_body"))
    return for_each_batch(
        polls.withColumns({"response_body": body, "poll_date": utc_date("polled_at")}),
        publish_batch,
    )


def publish_backlog(
    polls: DataFrame, boundaries: BoundaryStore
) -> tuple[Topic, TagLog]:
    """Process all available polls into a new topic and log in the shared folder."""
    spark = polls.sparkSession
    folder = new_run_folder(spark, "tagging")
    raw_topic = FolderTopic(spark, f"{folder}/raw")
    log = TagLog.at(spark, f"{folder}/log")
    drain(spark, tag_job(polls, boundaries, raw_topic, log), f"{folder}/progress")
    return raw_topic, log


def ingest_job(responses: DataFrame, path: str) -> DataStreamWriter:
    """Append one typed row per rating in a stream of landed responses to a Parquet table."""
    return (
        explode_feed_ratings(responses)
        .writeStream.format("parquet")
        .option("path", path)
    )


def ingest_new_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Incrementally ingest the responses landed since the last call and return the full table."""
    spark = responses.sparkSession
    drain(spark, ingest_job(responses, f"{folder}/ratings"), f"{folder}/progress")
    return spark.read.schema(explode_feed_ratings(responses).schema).parquet(
        f"{folder}/ratings"
    )


def tag_and_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tag job on the recorded polls and return the messages published to the raw topic."""
    raw_topic, _ = _publish_recorded_polls(spark, data_dir)
    return decode(raw_topic.read(), {"movieId": TEXT, "city": TEXT}).select(
        get_header("poll_id").cast("bigint").alias("poll_id"),
        get_header("element_no").cast("int").alias("element_no"),
        "movie_id",
        "city",
        col("msg_value").cast("string"),
    )


def tag_health_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tag job on the recorded polls and return its health report."""
    _, log = _publish_recorded_polls(spark, data_dir)
    return log.report()


def boundary_store_shared_tagging(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Count feed and archive ratings per city, tagging both with the same boundary store.

    If an earlier run already loaded the store at ``store_path``, it is reused without reloading.
    """
    folder = new_run_folder(spark, "shared-tagging")
    store = BoundaryStore(spark, store_path or f"{folder}/boundaries")
    if not store.is_loaded():
        store.load(read_table(spark, data_dir, "city_shapes"))
    raw_topic, _ = publish_backlog(stream_table(spark, data_dir, "feed_polls"), store)
    archive = VersionedTable(spark, f"{folder}/archive-tags")
    points = deduplicate_ratings(
        read_table(spark, data_dir, "rating_archive"), "longitude", "latitude"
    )
    archive.overwrite(store.index().tag(points))
    city_sources = (
        (store.shapes().filter(isnotnull("polygons")), None),
        (spark.range(1).withColumn("city", lit(UNKNOWN_CITY)), None),
        (with_city(raw_topic.read()), "feed"),
        (archive.read(), "archive"),
    )
    combined = reduce(
        DataFrame.union,
        (df.select("city", lit(job).alias("job")) for df, job in city_sources),
    )
    count_exprs = [
        count_if(col("job") == job).alias(f"{job}_ratings")
        for job in ("feed", "archive")
    ]
    return combined.groupBy("city").agg(*count_exprs)


def _publish_recorded_polls(spark: SparkSession, data_dir: str) -> tuple[Topic, TagLog]:
    boundaries = BoundaryStore(spark, new_run_folder(spark, "boundaries"))
    boundaries.load(read_table(spark, data_dir, "city_shapes"))
    return publish_backlog(stream_table(spark, data_dir, "feed_polls"), boundaries)


def _filter_new_polls(polls: DataFrame, processed: VersionedTable) -> DataFrame:
    """Deduplicate polls by ID and drop those already processed.

    A duplicate has the same timestamp as its original, so only that date's partition is checked.
    """
    if processed.version():
        batch_bounds = polls.agg(
            collect_set("poll_date"), F.min("poll_id"), F.max("poll_id")
        )
        dates, min_id, max_id = batch_bounds.first()
        seen_ids = processed.read(partitions=dates).filter(
            col("poll_id").between(min_id, max_id)
        )
        polls = polls.join(seen_ids.hint("merge"), "poll_id", "left_anti")
    return polls.dropDuplicates(["poll_id"])


def _compute_health_metrics(elements: DataFrame, unusable_count: int) -> DataFrame:
    outcome = (
        when(isnull("http_status"), "no_response")
        .when(~is_successful_poll(), "http_error")
        .when(~col("is_array"), "bad_body")
        .otherwise("ok")
    )
    is_rating = col("is_rating")
    metric_flags = (
        zeroifnull("element_no") == 0,
        is_rating,
        isnotnull("element_no") & ~is_rating,
        is_rating & isnull("rank"),
    )
    columns = {
        "hour_start": floor_time("polled_at", HOUR),
        "outcome": outcome,
        "unusable_shapes": lit(unusable_count).cast("bigint"),
        **{
            name: flag.cast("int")
            for name, flag in zip(_HEALTH_SUM_COLUMNS, metric_flags, strict=True)
        },
    }
    return _aggregate_health_metrics(elements.withColumns(columns))


def _aggregate_health_metrics(rows: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in _HEALTH_SUM_COLUMNS]
    return rows.groupBy(*_HEALTH_KEY, "poll_date").agg(
        *sum_exprs, F.max("unusable_shapes").alias("unusable_shapes")
    )
