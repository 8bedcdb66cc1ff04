"""Restart and replay simulations and a broker smoke test, for pre-production checks.

Each scenario feeds a recorded topic to the production jobs, either all at once or in segments,
and reports what they published.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from reelpulse.operators.messages import RECORD_KEY, SEND_ORDER, WINDOW_KEY
from reelpulse.operators.ordered import get_latest_by_key
from reelpulse.plans.decoding import decode_count_records
from reelpulse.session import new_run_folder
from reelpulse.sources.kafka import Broker, open_topic
from reelpulse.sources.tables import read_messages
from reelpulse.sources.topics import FolderTopic
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.alerting import alert_job
from reelpulse.streaming.counting import count_job, counts_table, stored_counts_job
from reelpulse.streaming.runner import drain
from reelpulse.streaming.system import TOPICS

# Stress recovery by stopping mid-window, during a burst in the recorded traffic.
STOP_AT = datetime(2025, 4, 12, 19, 32, 30, tzinfo=UTC)


def split_at(
    records: DataFrame, arrival_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split records by arrival time into segments before, between and after the cutoffs."""
    segments = []
    for cutoff in sorted(cutoffs):
        segments.append(records.filter(col(arrival_col) < cutoff))
        records = records.filter(col(arrival_col) >= cutoff)
    return [*segments, records]


def rates_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop and resume the count job; return each window's count at the stop and at the end."""
    folder = new_run_folder(spark, "count-restart")
    raw, aggregates = _create_topics(spark, folder, "raw", "aggregates")
    snapshots = []
    for segment in split_at(
        read_messages(spark, data_dir, "raw_records"), "appended_at", [stop_at]
    ):
        raw.mirror(segment)
        drain(spark, count_job(raw.stream(), aggregates), f"{folder}/progress")
        snapshots.append(
            get_latest_by_key(
                decode_count_records(aggregates.read()), WINDOW_KEY, SEND_ORDER
            )
        )
    return _join_earlier_counts(*snapshots).select(
        *WINDOW_KEY, zeroifnull("earlier").alias("count_at_stop"), "ratings_per_minute"
    )


def rates_replay_from_earliest(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Restart the count job with a fresh checkpoint and report how the replay affects its table."""
    folder = new_run_folder(spark, "count-replay")
    raw = FolderTopic(spark, f"{folder}/raw")
    rates = counts_table(spark, f"{folder}/rates")
    snapshots = []
    segments = split_at(
        read_messages(spark, data_dir, "raw_records"), "appended_at", [stop_at]
    )
    for run, segment in enumerate(segments, 1):
        raw.mirror(segment)
        drain(spark, stored_counts_job(raw.stream(), rates), f"{folder}/progress-{run}")
        snapshots.append(rates.read())
    is_unchanged = col("earlier") == col("ratings_per_minute")
    outcome = (
        when(isnull("earlier"), "new").when(is_unchanged, "same").otherwise("changed")
    )
    windows = _join_earlier_counts(*snapshots)
    return windows.select(*WINDOW_KEY, "ratings_per_minute", outcome.alias("outcome"))


def alerts_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop and resume the alert job; return each window's first alerting run and alert count."""
    folder = new_run_folder(spark, "alert-restart")
    aggregates, alerts = _create_topics(spark, folder, "aggregates", "alerts")
    alert_state = VersionedTable(spark, f"{folder}/alerted")
    snapshots = []
    segments = split_at(
        read_messages(spark, data_dir, "aggregate_records"), "msg_ts", [stop_at]
    )
    for run, segment in enumerate(segments, 1):
        aggregates.mirror(segment)
        drain(
            spark,
            alert_job(aggregates.stream(), alerts, alert_state),
            f"{folder}/progress",
        )
        snapshots.append(
            decode_count_records(alerts.read()).withColumn("after_run", lit(run))
        )
    return (
        DataFrame.union(*snapshots)
        .groupBy(*WINDOW_KEY)
        .agg(
            F.min("after_run").alias("first_run"),
            count_if(col("after_run") == len(segments)).alias("alerts"),
        )
    )


def smoke_test_broker(
    broker: Broker, raw_records: DataFrame, counts: DataFrame
) -> DataFrame:
    """Write all three topics to a broker, read them back and return per-topic statistics.

    The inputs are published to the raw and aggregates topics, and the alert job populates the
    alerts topic. All topic names are prefixed with ``rehearsal-``.
    """
    spark = counts.sparkSession
    folder = new_run_folder(spark, "topics")
    topics = {
        name: open_topic(spark, f"rehearsal-{name}", folder, broker) for name in TOPICS
    }
    topics["raw"].publish(raw_records)
    # Publishing assigns new offsets, and alerts depend on the order of same-timestamp counts.
    topics["aggregates"].publish(counts.orderBy(*RECORD_KEY))
    alert_state = VersionedTable(spark, f"{folder}/alerted")
    job = alert_job(topics["aggregates"].stream(), topics["alerts"], alert_state)
    drain(spark, job, f"{folder}/progress")
    topic_dfs = (
        topic.read().withColumn("topic", lit(name)) for name, topic in topics.items()
    )
    return (
        reduce(DataFrame.union, topic_dfs)
        .groupBy("topic")
        .agg(
            count("*").alias("records"),
            count("msg_key").alias("keyed_records"),
            F.sum(octet_length("msg_value")).alias("value_bytes"),
        )
    )


def _create_topics(spark: SparkSession, folder: str, *names: str) -> list[FolderTopic]:
    return [FolderTopic(spark, f"{folder}/{name}") for name in names]


def _join_earlier_counts(earlier: DataFrame, final: DataFrame) -> DataFrame:
    """Return each window's final ``ratings_per_minute`` with its ``earlier`` count, if any."""
    earlier = earlier.select(*WINDOW_KEY, col("ratings_per_minute").alias("earlier"))
    windows = final.unionByName(earlier, allowMissingColumns=True).groupBy(*WINDOW_KEY)
    return windows.agg(
        *(F.max(name).alias(name) for name in ("earlier", "ratings_per_minute"))
    )
