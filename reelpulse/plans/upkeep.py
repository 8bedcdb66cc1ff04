"""Warehouse maintenance: retention and compaction."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, row_number, struct, when

from reelpulse.defaults import RETENTION_DAYS
from reelpulse.functions.columns import floor_div
from reelpulse.operators.messages import RECORD_KEY, SEND_ORDER
from reelpulse.session import new_run_folder
from reelpulse.sources.tables import read_table
from reelpulse.sources.versioned import VersionedTable
from reelpulse.sources.warehouse import to_storage_layout, warehouse_table

# Compaction partitions each key's records into blocks of this many offsets to split hot keys.
_OFFSETS_PER_BLOCK = 2**14


def expire(
    warehouse: VersionedTable,
    retention_days: int = RETENTION_DAYS,
    today: date | None = None,
) -> DataFrame:
    """Drop partitions more than ``retention_days`` before ``today`` (default: the latest date).

    No data is rewritten. Returns the row count per date before and after the drop.
    """
    dates = [date.fromisoformat(value) for value in warehouse.partitions()]
    cutoff_date = (today or max(dates, default=date.max)) - timedelta(
        days=retention_days
    )
    rows_before = warehouse.read().select("msg_date", lit(False).alias("afterwards"))
    warehouse.drop_partitions(day for day in dates if day < cutoff_date)
    rows_after = warehouse.read().select("msg_date", lit(True).alias("afterwards"))
    return (
        rows_before.union(rows_after)
        .groupBy("msg_date")
        .agg(
            (col("msg_date") < cutoff_date).alias("expired"),
            count_if(~col("afterwards")).alias("rows_before"),
            count_if("afterwards").alias("rows_after"),
        )
    )


def get_latest_per_key(records: DataFrame) -> DataFrame:
    """Return the last sent record per ``msg_key``, with the key's record count as ``versions``.

    Message values are not parsed, and all distinct records with a null key are retained.
    """
    latest = F.max(
        struct(*SEND_ORDER, *records.drop("msg_key", "versions", *SEND_ORDER).columns)
    )
    # Co-locate duplicates and a key's nearby versions so partial aggregation yields one row.
    partitioned = (
        records.withColumn("block", floor_div(col("msg_offset"), _OFFSETS_PER_BLOCK))
        .repartition("msg_key", "msg_partition", "block")
        .withColumn("keyless", when(isnull("msg_key"), struct(*RECORD_KEY)))
    )
    group_cols = ("msg_key", "keyless")
    # Deduplicate with row_number(): it shares the groupBy's sort and, unlike distinct(), needs no
    # hash table.
    dedup_window = Window.partitionBy(
        *group_cols, *partitioned.drop(*group_cols).columns
    ).orderBy("msg_offset")
    return (
        partitioned.withColumn("copy_no", row_number().over(dedup_window))
        .filter(col("copy_no") == 1)
        .groupBy(*group_cols)
        .agg(latest.alias("last"), F.sum("versions").alias("versions"))
        .select("msg_key", "last.*", "versions")
        .select(*records.columns)
    )


def compact(warehouse: VersionedTable) -> None:
    """Write a new table version containing only the latest record per key.

    Readers see the previous version until the write is committed.
    """
    warehouse.overwrite(get_latest_per_key(warehouse.read()))


def warehouse_expire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention period to a stored copy of the warehouse and report on each date."""
    return expire(_create_warehouse_copy(spark, data_dir))


def warehouse_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a stored copy of the warehouse and return its new version."""
    warehouse = _create_warehouse_copy(spark, data_dir)
    compact(warehouse)
    return warehouse.read().select(
        *RECORD_KEY, "msg_ts", "msg_key", "msg_value", "versions"
    )


def _create_warehouse_copy(spark: SparkSession, data_dir: str) -> VersionedTable:
    warehouse = warehouse_table(spark, new_run_folder(spark, "warehouse"))
    warehouse.append(to_storage_layout(read_table(spark, data_dir, "warehouse_rows")))
    return warehouse
