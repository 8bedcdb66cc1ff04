"""Incremental loads from the aggregates topic into the warehouse."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
)
from pyspark.sql.streaming import DataStreamWriter

from reelpulse.defaults import LOAD_PERIOD, RETENTION_DAYS
from reelpulse.functions.times import utc_date
from reelpulse.operators.messages import RECORD_KEY
from reelpulse.operators.sizing import with_join_hint, can_broadcast
from reelpulse.session import checkpointed, new_run_folder
from reelpulse.sources.batches import Batch, for_each_batch, force_batch_per_trigger
from reelpulse.sources.tables import read_table, stream_table
from reelpulse.sources.versioned import VersionedTable
from reelpulse.sources.warehouse import to_storage_layout, warehouse_table
from reelpulse.streaming.runner import drain, processing_time_trigger

# Trigger for a long-running load job. Drain the job instead for a single on-demand load.
LOAD_SCHEDULE = processing_time_trigger(LOAD_PERIOD)
_MESSAGE_COLUMNS = ("msg_key", "msg_value")
# The day after the recorded traffic ends.
RECORDED_TODAY = date(2025, 4, 21)


def utc_today() -> date:
    """Return the current UTC date from the system clock."""
    return datetime.now(UTC).date()


@dataclass(frozen=True)
class Retention:
    """Retain dates up to ``days`` before ``today``; ``purge`` deletes older ones from storage."""

    days: int = RETENTION_DAYS
    today: Callable[[], date] = utc_today
    purge: bool = False

    def oldest_kept(self) -> date:
        """Return the earliest date still within the retention period."""
        return self.today() - timedelta(days=self.days)

    def apply(self, warehouse: VersionedTable) -> None:
        """Drop expired date partitions. This is idempotent and rewrites no data."""
        cutoff = self.oldest_kept().isoformat()
        warehouse.drop_partitions(day for day in warehouse.partitions() if day < cutoff)
        if self.purge:
            warehouse.purge(lambda day: day < cutoff)


def import_rows(rows: DataFrame, warehouse: VersionedTable) -> None:
    """Initialize the warehouse with deduplicated rows in the ``warehouse_rows`` schema."""
    warehouse.overwrite(to_storage_layout(rows.distinct()))


def load_job(
    records: DataFrame, warehouse: VersionedTable, retention: Retention | None = None
) -> DataStreamWriter:
    """Append new records to the warehouse, storing key and value as unparsed text.

    Records are matched on partition and offset, so gaps below the highest stored offset are
    backfilled and a load from a fresh checkpoint adds no duplicates. If ``retention`` is set,
    expired records are filtered out and the policy is applied on every trigger, even an empty one.
    """
    text_columns = {
        name: make_valid_utf8(col(name).cast("string")) for name in _MESSAGE_COLUMNS
    }

    def load_batch(rows: DataFrame, batch: Batch) -> None:
        if retention:
            rows = rows.filter(utc_date("msg_ts") >= retention.oldest_kept())
        if warehouse.version():
            rows = _filter_new_records(rows, warehouse.read())
        new_rows = rows.withColumns({**text_columns, "synced_at": current_timestamp()})
        warehouse.append(to_storage_layout(new_rows, load_no=batch.number), batch)
        if retention:
            retention.apply(warehouse)

    stream = records.select(*RECORD_KEY, "msg_ts", *_MESSAGE_COLUMNS)
    return for_each_batch(
        force_batch_per_trigger(stream) if retention else stream, load_batch
    )


def warehouse_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded aggregates topic into a copy of the warehouse and return its rows."""
    folder = new_run_folder(spark, "load")
    warehouse = warehouse_table(spark, f"{folder}/warehouse")
    import_rows(read_table(spark, data_dir, "warehouse_rows"), warehouse)
    records = stream_table(spark, data_dir, "aggregate_records")
    drain(spark, load_job(records, warehouse), f"{folder}/progress")
    is_new = isnotnull("load_no").alias("is_new")
    return warehouse.read().select(
        *RECORD_KEY, "msg_ts", "msg_date", *_MESSAGE_COLUMNS, is_new
    )


def warehouse_rolling_retention(
    spark: SparkSession, data_dir: str, today: date = RECORDED_TODAY
) -> DataFrame:
    """Load a copy of the warehouse with purging enabled and report retention results per date."""
    folder = new_run_folder(spark, "rolling-load")
    retention = Retention(today=lambda: today, purge=True)
    warehouse = warehouse_table(spark, f"{folder}/warehouse")
    import_rows(read_table(spark, data_dir, "warehouse_rows"), warehouse)

    def count_by_date(rows: DataFrame, before: int = 0, after: int = 0) -> DataFrame:
        by_date = rows.groupBy(utc_date("msg_ts").alias("msg_date"))
        return by_date.agg(
            F.sum(lit(before)).alias("before"), F.sum(lit(after)).alias("after")
        )

    incoming = read_table(spark, data_dir, "aggregate_records")
    cutoff_ts = datetime.combine(retention.oldest_kept(), time.min, UTC)
    # Track the dates of excluded records; all other new records appear in the table after the load.
    excluded = incoming.filter(isnull("msg_ts") | (col("msg_ts") < cutoff_ts))
    new_excluded = _filter_new_records(excluded, warehouse.read())
    counts_before = checkpointed(
        count_by_date(warehouse.read(), before=1).union(count_by_date(new_excluded))
    )
    records = stream_table(spark, data_dir, "aggregate_records")
    drain(spark, load_job(records, warehouse, retention), f"{folder}/progress")
    msg_date = col("msg_date")
    return (
        counts_before.union(count_by_date(warehouse.read(), after=1))
        .groupBy(msg_date)
        .agg(
            (msg_date < retention.oldest_kept()).alias("expired"),
            F.sum("before").alias("records_before"),
            F.sum("after").alias("records_after"),
            msg_date.cast("string")
            .isin(warehouse.partitions_on_storage())
            .alias("on_storage"),
        )
    )


def _filter_new_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the incoming records whose partition and offset are not stored yet.

    Records above their partition's highest stored offset (usually nearly all) need no shuffle.
    """
    stored_in_range, use_broadcast = _get_stored_in_offset_range(stored, incoming)
    max_offsets = stored_in_range.groupBy("msg_partition").agg(
        F.max("msg_offset").alias("stored_to")
    )
    joined = incoming.join(
        with_join_hint(max_offsets, use_broadcast), "msg_partition", "left"
    )
    overlaps = coalesce(col("msg_offset") <= col("stored_to"), lit(False))
    gap_records = joined.filter(overlaps).join(
        stored_in_range, list(RECORD_KEY), "left_anti"
    )
    return joined.filter(~overlaps).unionByName(gap_records).select(*incoming.columns)


def _get_stored_in_offset_range(
    stored: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, bool]:
    """Return the stored records within each partition's incoming offset range (usually none).

    Also return whether a table with one row per incoming partition can be broadcast.
    """
    offset = col("msg_offset")
    offset_ranges = incoming.groupBy("msg_partition").agg(
        F.min(offset).alias("first"), F.max(offset).alias("last")
    )
    num_partitions, min_offset, max_offset = offset_ranges.agg(
        count("*"), F.min("first"), F.max("last")
    ).first()
    use_broadcast = can_broadcast(stored.sparkSession, 64 * num_partitions)
    # Filter on literal bounds so predicate pushdown can skip Parquet row groups.
    stored_in_range = (
        stored.filter(offset.between(min_offset, max_offset))
        .join(with_join_hint(offset_ranges, use_broadcast), "msg_partition")
        .filter(offset.between(col("first"), col("last")))
    )
    return stored_in_range, use_broadcast
