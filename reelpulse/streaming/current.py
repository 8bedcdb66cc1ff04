"""Typed tables materialized from the aggregates topic.

A stored row is replaced only by one that is later in a total order, so results are independent of
arrival order, micro-batch boundaries and duplicate delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.operators.counts import get_latest_counts
from reelpulse.operators.messages import SEND_ORDER, WINDOW_KEY, count_updates
from reelpulse.operators.ordered import get_latest_by_key
from reelpulse.session import new_run_folder
from reelpulse.sources.batches import Batch, for_each_batch
from reelpulse.sources.tables import read_messages, stream_messages
from reelpulse.sources.versioned import VersionedTable
from reelpulse.streaming.counting import with_window_date, windows_table
from reelpulse.streaming.runner import drain


def current_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`current_rates_job`."""
    return windows_table(spark, path, _get_latest_with_outcome)


def serving_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the target table for :func:`newest_minute_job`."""
    return VersionedTable(spark, path, combine=_get_latest_per_city)


def seed_current_rates(history: DataFrame, current_rates: VersionedTable) -> None:
    """Seed the table with the latest update for each window in the warehouse."""
    current_rates.overwrite(_to_current_rows(history, "kept"))


def current_rates_job(
    records: DataFrame, current_rates: VersionedTable
) -> DataStreamWriter:
    """Upsert each window's latest count in send order.

    ``outcome`` records whether the row was kept, updated or inserted relative to the seed data.
    """

    def upsert(rows: DataFrame, batch: Batch) -> None:
        current_rates.upsert(_to_current_rows(rows, "inserted"), batch)

    return for_each_batch(records.select(*SEND_ORDER, "msg_value"), upsert)


def newest_minute_job(records: DataFrame, serving: VersionedTable) -> DataStreamWriter:
    """Upsert the last sent count of each city's latest window, ignoring older windows."""
    return for_each_batch(
        count_updates(records),
        lambda rows, batch: serving.upsert(_get_latest_per_city(rows), batch),
    )


def current_rates_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the aggregates topic with warehouse history and return each window's current count."""
    folder = new_run_folder(spark, "current-rates")
    current_rates = current_table(spark, f"{folder}/rates")
    seed_current_rates(read_messages(spark, data_dir, "warehouse_rows"), current_rates)
    records = stream_messages(spark, data_dir, "aggregate_records")
    drain(spark, current_rates_job(records, current_rates), f"{folder}/progress")
    return current_rates.read().select(
        *WINDOW_KEY, "ratings_per_minute", "msg_ts", "outcome"
    )


def latest_rates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table after processing the recorded aggregates topic."""
    folder = new_run_folder(spark, "newest-minutes")
    serving = serving_table(spark, f"{folder}/serving")
    records = stream_messages(spark, data_dir, "aggregate_records")
    drain(spark, newest_minute_job(records, serving), f"{folder}/progress")
    return serving.read().select(*WINDOW_KEY, "ratings_per_minute", "msg_ts")


def _get_latest_per_city(updates: DataFrame) -> DataFrame:
    return get_latest_by_key(updates, ["city"], ["window_start", *SEND_ORDER])


def _to_current_rows(records: DataFrame, outcome: str) -> DataFrame:
    return with_window_date(
        get_latest_counts(records).withColumn("outcome", lit(outcome))
    )


def _get_latest_with_outcome(rows: DataFrame) -> DataFrame:
    # Break ties in favor of the seeded row: a tie means the topic delivered the same record.
    is_seed = (col("outcome") == "kept").alias("is_seed")
    windows = rows.groupBy(*WINDOW_KEY, "window_date").agg(
        F.max(struct(*SEND_ORDER, is_seed, "ratings_per_minute")).alias("last"),
        bool_or(col("outcome") != "inserted").alias("was_seeded"),
    )
    outcome = when(col("last.is_seed"), "kept").when(col("was_seeded"), "updated")
    return windows.select("*", "last.*", outcome.otherwise("inserted").alias("outcome"))
