"""Streaming jobs that count raw topic records per city and window.

Every record with a timestamp is counted. Malformed records are counted under a null city.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    sha2,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.defaults import ALERT_THRESHOLD, ALLOWED_LATENESS, WINDOW
from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.strict_json import INTEGER, NUMBER, TEXT
from reelpulse.functions.times import (
    MINUTE,
    floor_time,
    to_interval_string,
    parse_clock_text,
    parse_instant,
    shift_time,
    utc_date,
)
from reelpulse.operators.messages import (
    COUNT_FIELDS,
    WINDOW_KEY,
    decode,
    serialize_message,
    get_latest_messages,
    window_key,
    with_city,
)
from reelpulse.operators.ordered import get_latest_by_key
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import (
    Batch,
    cached,
    for_each_batch,
    require_no_batch_limit,
)
from reelpulse.sources.tables import stream_messages
from reelpulse.sources.topics import FolderTopic, Topic
from reelpulse.sources.versioned import Combine, VersionedTable
from reelpulse.streaming.runner import drain

_SLIDING_FIELDS = {
    "window_start": TEXT,
    "window_end": TEXT,
    "city": TEXT,
    "ratings": INTEGER,
    "mean_per_minute": NUMBER,
}


def windows_table(spark: SparkSession, path: str, combine: Combine) -> VersionedTable:
    """Return a table for per-window upserts, partitioned by the :func:`with_window_date` column."""
    return VersionedTable(spark, path, "window_date", combine)


def counts_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a windows table that keeps the latest ``revision`` of each window."""
    return windows_table(
        spark, path, lambda rows: get_latest_by_key(rows, WINDOW_KEY, ["revision"])
    )


def sums_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return a windows table that sums upserted values per window."""
    return windows_table(spark, path, _sum_by_window)


def with_window_date(windows: DataFrame) -> DataFrame:
    """Add ``window_date``, the UTC date of ``window_start``."""
    return windows.withColumn("window_date", utc_date("window_start"))


def count_by_window(
    records: DataFrame,
    window: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
    slide: timedelta | None = None,
    name: str = "ratings_per_minute",
) -> DataFrame:
    """Count raw records per city and ``msg_ts`` window, for streaming or batch input.

    When streaming, ``lateness`` is the watermark delay. Once the watermark passes a window, its
    state is evicted and its late records are dropped.
    """
    return (
        with_city(require_no_batch_limit(records).filter(isnotnull("msg_ts")))
        .withWatermark("msg_ts", to_interval_string(lateness))
        .groupBy(
            F.window(
                "msg_ts",
                to_interval_string(window),
                to_interval_string(slide or window),
            ),
            "city",
        )
        .agg(count("*").alias(name))
        .selectExpr(
            "city", "window.start AS window_start", "window.end AS window_end", name
        )
    )


def count_job(
    records: DataFrame,
    aggregates: Topic,
    window: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Publish a window's count as a keyed message whenever it changes."""
    counts = count_by_window(records, window, lateness)
    return aggregates.sink(
        counts.select(window_key(), serialize_message(*COUNT_FIELDS)), "update"
    )


def sliding_count_job(
    records: DataFrame,
    output_topic: Topic,
    window: timedelta = 5 * MINUTE,
    slide: timedelta = MINUTE,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Publish the count and mean rate of sliding windows whenever they change."""
    counts = count_by_window(
        records, window, lateness, slide, name="ratings"
    ).withColumn("mean_per_minute", col("ratings") / (window / MINUTE))
    return output_topic.sink(
        counts.select(window_key(), serialize_message(*_SLIDING_FIELDS)), "update"
    )


def closed_windows_job(
    records: DataFrame,
    path: str,
    window: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Append each window to a Parquet table once, after the watermark closes it."""
    counts = count_by_window(records, window, lateness)
    return (
        counts.writeStream.outputMode("append").format("parquet").option("path", path)
    )


def stored_counts_job(
    records: DataFrame,
    rates: VersionedTable,
    window: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Upsert the counts into a :func:`counts_table`.

    A new count replaces the stored one, so replaying the topic from the earliest offset repairs
    the table without double counting.
    """

    def upsert(counts: DataFrame, batch: Batch) -> None:
        rates.upsert(counts.withColumn("revision", lit(rates.version() + 1)), batch)

    return for_each_batch(
        with_window_date(count_by_window(records, window, lateness)), upsert, "update"
    )


def distinct_count_job(
    records: DataFrame,
    rates: VersionedTable,
    dedup_state: VersionedTable,
    window: timedelta = WINDOW,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataStreamWriter:
    """Maintain per-window counts of distinct ``messages`` and total ``records`` in a sums table.

    Duplicates have the same timestamp and payload bytes. ``dedup_state`` stores message digests
    for windows that still accept late records, and evicts them when the window closes.
    """

    def is_window_open(seen: DataFrame) -> Column:
        closes_at = shift_time(floor_time("msg_ts", window), window + lateness)
        return coalesce(closes_at > seen.agg(F.max("msg_ts")).scalar(), lit(True))

    def process_batch(rows: DataFrame, batch: Batch) -> None:
        if dedup_state.holds(batch):
            return
        flagged_rows = rows.withColumn("arrived", lit(1))
        if dedup_state.version():
            stored = dedup_state.read().withColumn("arrived", lit(0))
            flagged_rows = flagged_rows.filter(is_window_open(stored)).union(stored)
        messages = flagged_rows.groupBy(*rows.columns).agg(
            F.min("arrived").alias("messages"), F.sum("arrived").alias("records")
        )
        with cached(messages):
            window_start = floor_time("msg_ts", window).alias("window_start")
            deltas = messages.filter("records > 0").select(
                "city", window_start, "messages", "records"
            )
            rates.upsert(_sum_by_window(deltas), batch)
            dedup_state.overwrite(
                messages.filter(is_window_open(messages)).select(*rows.columns), batch
            )
        dedup_state.purge()

    timestamped = with_city(require_no_batch_limit(records).filter(isnotnull("msg_ts")))
    digest = unhex(sha2("msg_value", 256)).alias("digest")
    return for_each_batch(timestamped.select("msg_ts", "city", digest), process_batch)


def payload_time_job(
    records: DataFrame, rates: VersionedTable, window: timedelta = WINDOW
) -> DataStreamWriter:
    """Count ratings by their payload timestamp, falling back to ``msg_ts`` if it is invalid.

    Windows never close, so counts are stored in a :func:`sums_table` instead of streaming state.
    """
    ratings = decode(records, {"city": TEXT, "datetime": TEXT}).withColumn(
        "given_at", prevent_inlining(parse_clock_text("rated_at"))
    )
    windowed = ratings.select(
        "city",
        floor_time(coalesce("given_at", "msg_ts"), window).alias("window_start"),
        lit(1).alias("ratings_per_minute"),
        isnull("given_at").cast("int").alias("fallbacks"),
    ).filter(isnotnull("window_start"))
    return for_each_batch(
        windowed, lambda rows, batch: rates.upsert(_sum_by_window(rows), batch)
    )


def city_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recorded raw topic and return the latest count message per city and minute."""
    folder = new_run_folder(spark, "counts")
    aggregates = FolderTopic(spark, f"{folder}/aggregates")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, count_job(records, aggregates), f"{folder}/progress")
    latest_messages = get_latest_messages(aggregates.read())
    return decode(latest_messages, {"ratings_per_minute": INTEGER}).drop("readable")


def rates_sliding_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published rate per city and five-minute sliding window."""
    folder = new_run_folder(spark, "sliding-counts")
    output_topic = FolderTopic(spark, f"{folder}/smoothed")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, sliding_count_job(records, output_topic), f"{folder}/progress")
    return decode(get_latest_messages(output_topic.read()), _SLIDING_FIELDS).select(
        "city",
        parse_instant("window_start").alias("window_start"),
        parse_instant("window_end").alias("window_end"),
        "ratings",
        "mean_per_minute",
    )


def rates_closed_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return final counts for the minute windows closed by the end of the recorded raw topic."""
    folder = new_run_folder(spark, "closed-windows")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, closed_windows_job(records, f"{folder}/rates"), f"{folder}/progress")
    return spark.read.schema(count_by_window(records).schema).parquet(f"{folder}/rates")


def rates_without_retries_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts with producer retries deduplicated.

    ``inflated`` flags windows that exceed the alert threshold only when retries are counted.
    """
    folder = new_run_folder(spark, "distinct-counts")
    rates = sums_table(spark, f"{folder}/rates")
    records = stream_messages(spark, data_dir, "raw_records")
    dedup_state = VersionedTable(spark, f"{folder}/open-messages")
    drain(spark, distinct_count_job(records, rates, dedup_state), f"{folder}/progress")
    distinct_count = col("messages")
    total_count = col("records")
    return rates.read().select(
        *WINDOW_KEY,
        distinct_count.alias("ratings_per_minute"),
        (total_count - distinct_count).alias("retries"),
        ((distinct_count <= ALERT_THRESHOLD) & (total_count > ALERT_THRESHOLD)).alias(
            "inflated"
        ),
    )


def rates_by_payload_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-minute counts by payload timestamp, including all late-arriving ratings."""
    folder = new_run_folder(spark, "payload-time-counts")
    rates = sums_table(spark, f"{folder}/rates")
    records = stream_messages(spark, data_dir, "raw_records")
    drain(spark, payload_time_job(records, rates), f"{folder}/progress")
    return rates.read().drop("window_date")


def _sum_by_window(rows: DataFrame) -> DataFrame:
    sums = [
        F.sum(name).alias(name)
        for name in rows.drop(*WINDOW_KEY, "window_date").columns
    ]
    return with_window_date(rows.groupBy(*WINDOW_KEY).agg(*sums))
