"""Audits of the feed-to-warehouse pipeline for missing, duplicate and out-of-order data."""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    avg,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from reelpulse.defaults import LOAD_PERIOD
from reelpulse.functions.columns import prevent_inlining
from reelpulse.functions.strict_json import TEXT, is_array, parse_object_array
from reelpulse.functions.times import (
    HOUR,
    MILLISECOND,
    millis_between,
    shift_time,
    utc_date,
)
from reelpulse.operators import bitmaps
from reelpulse.operators.feed import is_successful_poll
from reelpulse.operators.messages import (
    RECORD_KEY,
    SEND_ORDER,
    WINDOW_KEY,
    count_updates,
)
from reelpulse.operators.ordered import after, before, with_running_aggregates
from reelpulse.operators.sizing import materialize_with_join_hint
from reelpulse.sources.tables import read_messages, read_table


def find_offset_gaps(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of missing offsets between existing offsets, per table and partition."""
    offset_dfs = (
        records.select(lit(name).alias("table_name"), *RECORD_KEY)
        for name, records in tables.items()
    )
    partition_keys = ["table_name", "msg_partition"]
    offset_bitmaps = bitmaps.pack_bitmaps(
        reduce(DataFrame.union, offset_dfs), partition_keys, col("msg_offset")
    )
    runs = offset_bitmaps.select(*partition_keys, inline(bitmaps.extract_bit_runs()))
    run_start = col("first")
    prev_run_end = col("reached")
    return (
        with_running_aggregates(
            runs, partition_keys, ["first"], reached=before(F.max, "last")
        )
        .filter(run_start > prev_run_end + 1)
        .select(
            *partition_keys,
            (prev_run_end + 1).alias("first_missing"),
            (run_start - 1).alias("last_missing"),
            (run_start - prev_run_end - 1).alias("missing"),
        )
    )


def find_outages(polls: DataFrame) -> DataFrame:
    """Find each poller's runs of consecutive polls that returned no complete JSON array.

    Failed polls belong to the same outage if they share the same next valid poll.
    """
    is_valid = (is_successful_poll() & is_array(col("response_body"))).alias("good")
    poll_key = struct("polled_at", "poll_id")
    with_recovery = with_running_aggregates(
        polls.select("feed_id", "polled_at", "poll_id", is_valid).distinct(),
        keys=["feed_id"],
        order=["polled_at", "poll_id"],
        recovery=after(F.min, when(col("good"), poll_key)),
    )
    return (
        with_recovery.filter(~col("good"))
        .groupBy("feed_id", "recovery")
        .agg(
            F.min(poll_key).poll_id.alias("first_poll_id"),
            F.min("polled_at").alias("started_at"),
            F.max("polled_at").alias("last_failed_at"),
            count("*").alias("failed_polls"),
            col("recovery.polled_at").alias("recovered_at"),
        )
        .drop("recovery")
    )


def find_repeated_polls(polls: DataFrame) -> DataFrame:
    """Find polls that duplicate their poller's most recent response containing ratings.

    Each such poll has its own id, so the tag job publishes its ``ratings`` again. Response bodies
    are compared by digest to keep the sorted rows small.
    """
    body = col("response_body")
    rating_count = array_size(
        array_compact(parse_object_array(body, {"movieId": TEXT}))
    )
    responses = polls.filter(is_successful_poll()).select(
        "feed_id",
        "polled_at",
        "poll_id",
        unhex(sha2(body, 256)).alias("digest"),
        prevent_inlining(rating_count).alias("ratings"),
    )
    with_prior = with_running_aggregates(
        responses.filter(col("ratings") > 0).distinct(),
        keys=["feed_id"],
        order=["polled_at", "poll_id"],
        prior=before(F.max, struct("polled_at", "poll_id", "digest")),
    )
    return with_prior.filter(col("digest") == col("prior.digest")).select(
        "feed_id",
        "poll_id",
        "polled_at",
        col("prior.poll_id").alias("same_as"),
        "ratings",
    )


def compute_load_lag(
    warehouse: DataFrame, load_period: timedelta = LOAD_PERIOD
) -> DataFrame:
    """Compute warehouse load lag per send date and partition.

    A record is ``overdue`` if its lag exceeds two load periods, meaning at least one load missed it.
    """
    lag_ms = col("wait_ms")
    records = warehouse.select(
        utc_date("msg_ts").alias("msg_date"),
        *RECORD_KEY,
        millis_between("msg_ts", "synced_at").alias("wait_ms"),
    )
    return (
        records.distinct()
        .groupBy("msg_date", "msg_partition")
        .agg(
            count("*").alias("records"),
            count_if(lag_ms > 2 * load_period // MILLISECOND).alias("overdue"),
            avg(lag_ms).alias("mean_wait_ms"),
            F.max(lag_ms).alias("max_wait_ms"),
        )
    )


def summarize_revisions(updates: DataFrame) -> DataFrame:
    """Summarize the revisions to each window's count.

    A window is ``replayed`` if an update was sent more than an hour after the window start.
    """
    update_struct = struct(*SEND_ORDER, "ratings_per_minute")
    with_prior = with_running_aggregates(
        updates.distinct(), WINDOW_KEY, SEND_ORDER, prior=before(F.max, update_struct)
    )
    is_decrease = col("ratings_per_minute") < col("prior.ratings_per_minute")
    return with_prior.groupBy(*WINDOW_KEY).agg(
        count("*").alias("updates"),
        F.max(update_struct).ratings_per_minute.alias("final_count"),
        F.max("ratings_per_minute").alias("max_count"),
        count_if(is_decrease).alias("decreases"),
        F.min("msg_ts").alias("first_sent"),
        F.max("msg_ts").alias("last_sent"),
        (F.max("msg_ts") > shift_time("window_start", HOUR)).alias("replayed"),
    )


def find_stale_periods(updates: DataFrame) -> DataFrame:
    """Find periods when a city's latest message had an older window than an earlier message."""
    served_windows = updates.groupBy("city", col("msg_ts").alias("stale_from")).agg(
        F.max("window_start").alias("served_window")
    )
    periods = with_running_aggregates(
        served_windows,
        keys=["city"],
        order=["stale_from"],
        stale_until=after(F.min, "stale_from"),
        newest_window=before(F.max, "served_window"),
    )
    return periods.filter(col("served_window") < col("newest_window")).select(
        "city", "stale_from", "stale_until", "served_window", "newest_window"
    )


def reconcile_warehouse(topic: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Count matched, differing, warehouse-only, skipped and pending records per partition.

    A record is skipped if it is missing from the warehouse but a higher offset from the same
    partition has been loaded.
    """
    content = struct(
        "msg_ts",
        *(col(name).cast("binary").alias(name) for name in ("msg_key", "msg_value")),
    )
    max_loaded_offsets = warehouse.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("loaded_to")
    )
    topic_records = topic.join(
        materialize_with_join_hint(max_loaded_offsets, lit(48)), "msg_partition", "left"
    ).select(*RECORD_KEY, "loaded_to", content.alias("sent"))
    warehouse_records = warehouse.select(*RECORD_KEY, content.alias("stored"))
    records = (
        topic_records.unionByName(warehouse_records, allowMissingColumns=True)
        .groupBy(*RECORD_KEY)
        .agg(*(F.max(name).alias(name) for name in ("sent", "stored", "loaded_to")))
    )
    status = (
        when(isnull("sent"), "warehouse_only")
        .when(col("sent") == col("stored"), "matched")
        .when(isnotnull("stored"), "differs")
        .when(col("msg_offset") < col("loaded_to"), "skipped")
        .otherwise("pending")
    )
    return records.groupBy("msg_partition", status.alias("status")).agg(
        count("*").alias("records"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps in the raw topic, the aggregates topic and the warehouse."""
    table_names = ("raw_records", "aggregate_records", "warehouse_rows")
    return find_offset_gaps(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each poller's outages and recovery times."""
    return find_outages(read_messages(spark, data_dir, "feed_polls"))


def feed_echoes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report polls whose ratings were double-counted because the feed repeated its last response."""
    return find_repeated_polls(read_messages(spark, data_dir, "feed_polls"))


def warehouse_load_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report warehouse lag against the load schedule, by date and partition."""
    return compute_load_lag(read_table(spark, data_dir, "warehouse_rows"))


def window_revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report updates, count decreases and replays after a restart for each stored window."""
    return summarize_revisions(
        count_updates(read_messages(spark, data_dir, "warehouse_rows"))
    )


def served_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when lookups would have returned a stale window."""
    return find_stale_periods(
        count_updates(read_messages(spark, data_dir, "warehouse_rows"))
    )


def warehouse_topic_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse against the aggregates topic."""
    return reconcile_warehouse(
        read_table(spark, data_dir, "aggregate_records"),
        read_table(spark, data_dir, "warehouse_rows"),
    )
